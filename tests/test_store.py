"""Versioned store: publish-last visibility, appends by reference, replays refused."""

from __future__ import annotations

import uuid

import pytest

from dispatchlens.session import shared_folder
from dispatchlens.store import VersionedStore, commit_tables


def test_versions_publish_append_and_replay(spark):
    store = VersionedStore(spark, f"{shared_folder(spark)}/tests/store-{uuid.uuid4().hex[:8]}")
    base = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    v0 = commit_tables(store, {"t": base})
    assert v0 == 0 and store.read("t").count() == 2
    # A written but unpublished version is invisible.
    store.write("t", spark.createDataFrame([(9, "z")], "id long, v string"), 1)
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    # An append references the previous folders instead of copying them.
    store.append("t", spark.createDataFrame([(3, "c")], "id long, v string"), 1, base=store.paths("t", 0))
    store.publish(1)
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 3]
    assert store.paths("t", 1)[0] == store.version_path("t", 0)
    with pytest.raises(ValueError):
        store.write("t", base, 1)


def test_repeating_a_version_never_touches_another_runs_files(spark):
    import os

    root = f"{shared_folder(spark)}/tests/store-{uuid.uuid4().hex[:8]}"
    first, second = VersionedStore(spark, root), VersionedStore(spark, root)
    first.write("t", spark.createDataFrame([(1,)], "id long"), 0)  # this run stops before publishing
    left = first.version_path("t", 0)
    second.write("t", spark.createDataFrame([(2,)], "id long"), 0)
    second.publish(0)
    local = left[len("file:"):] if left.startswith("file:") else left
    assert os.path.isdir(local) and os.listdir(local)
    assert [r.id for r in VersionedStore(spark, root).read("t").collect()] == [2]
