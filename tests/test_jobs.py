"""Jobs that write: published versions, reports beside them, idempotent appends."""

from __future__ import annotations

import uuid

from dispatchlens import jobs
from dispatchlens.session import shared_folder
from dispatchlens.sources.files import read_send_log_csv
from dispatchlens.store import VersionedStore


def test_load_contacts_reports_row_count(spark, sf0001):
    loaded = jobs.load_contacts(spark, sf0001)
    root = loaded.inputFiles()[0].split("/companies/")[0]
    assert jobs.loaded_row_count(spark, root) == loaded.count()
    assert VersionedStore(spark, root).read("ledger").count() == 0


def test_append_send_log_twice_appends_nothing_new(spark, sf0001):
    root = f"{shared_folder(spark)}/tests/sendlog-{uuid.uuid4().hex[:8]}"
    first = jobs.append_send_log(spark, sf0001, store_root=root)
    n = first.count()
    assert n > 0
    second = jobs.append_send_log(spark, sf0001, store_root=root)
    assert second.count() == 0
    store = VersionedStore(spark, root)
    csv_paths = [store.version_path("send_log_csv", v) for v in store.published_versions()]
    assert read_send_log_csv(spark, csv_paths).count() == n
