"""Columns of the user that share names with inner ones, signs that only look like letters, and URL templates that
must not depend on how many pages a host has or how deep they lie. All rows are made up."""

from __future__ import annotations

import pytest

from farebox.llm import exact, language, toxicity, urls


def test_dropping_copies_keeps_every_column_of_the_user(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (2, "a  b", "y", 2)], "doc_id long, text string, _digest string, id long")
    assert [tuple(r) for r in exact.drop_copies(docs).collect()] == [(1, "a b", "x", 1)]


def test_documents_may_have_a_column_named_like_the_label(spark):
    docs = spark.createDataFrame([(i, ["fine words", "vile words"][i % 2] + f" {i}", 0) for i in range(40)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert all(r.predicted == r.doc_id % 2 for r in rows)


def test_fractions_and_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ² 12", "Ⅷ", "_?!", "٣"]))
    assert all(map(language.has_letter, ["1a", "é", "中", "ß"]))


def verdicts(spark, pages: list[str], rules: list[urls.Rule]) -> dict[str, str]:
    table = spark.createDataFrame([*enumerate(f"http://h.org{p}" for p in pages)], "page_id long, url string")
    return {r.path: r.verdict for r in urls.judge_urls(table, rules).collect()}


@pytest.mark.parametrize("judged", [4, 40])
def test_templates_do_not_depend_on_the_number_of_pages(spark, judged):
    rules = [urls.Rule("h.org", "/de/1", "block"), urls.Rule("h.org", "/en/1", "allow")]
    found = verdicts(spark, [f"/{lang}/1{n}" for lang in ("de", "en") for n in range(judged)] + ["/de/2", "/en/2"], rules)
    assert (found["/de/2"], found["/en/2"]) == ("block", "allow")


@pytest.mark.parametrize("above", ["", "/a/b", "/a/b/c/d", "/a/b/c/d/e/f/g"])
def test_templates_do_not_depend_on_depth(spark, above):
    rules = [urls.Rule("h.org", f"{above}/x/", "block")]
    found = verdicts(spark, [f"{above}/x/p{'q' * n}" for n in range(9)] + [f"{above}/other/page", f"{above}/x", "/"], rules)
    assert found[f"{above}/other/page"] == found["/"] == "allow"
    assert all(found[f"{above}/x/p{'q' * n}"] == "block" for n in range(9))
