"""URL verdicts on a made-up host with few pages."""

from __future__ import annotations

import pytest

from farebox.llm import urls


@pytest.mark.parametrize("times", [1, 10])
def test_blocked_folder_does_not_block_its_neighbours(spark, times):
    pages = [f"http://a.example.com/{folder}/{chr(97 + k) * (1 + t)}"
             for folder, n in (("de", 4), ("en", 3), ("fr", 2)) for k in range(n) for t in range(times)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = urls.judge_urls(table, [urls.Rule("example.com", "/de/", "block")]).collect()
    assert len(found) == len(pages)
    assert all((r["verdict"] == "block") == r["path"].startswith("/de/") for r in found)
