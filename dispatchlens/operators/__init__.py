"""DataFrame operators over the campaign tables. Each returns a lazy DataFrame."""
