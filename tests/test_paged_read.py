"""Paged sources are asked page by page, one task per slice."""

from __future__ import annotations

from lakeward.sources.paged import read_pages


def test_each_page_is_fetched_once_and_alone(spark, tmp_path):
    asked = str(tmp_path)

    def fetch(part: str, mark: int | None) -> tuple[list[tuple], int | None]:
        with open(f"{asked}/{part}-{mark}", "x"):  # a second call for the page would fail
            pass
        sizes = {"a": [3, 2, 0, 1], "b": [0], "c": [4]}[part]
        at = mark or 0
        return [(f"{part}{at}{i}", None) for i in range(sizes[at])], at + 1 if at + 1 < len(sizes) else None

    rows = read_pages(spark, ["a", "b", "c"], fetch, "id string, note string").collect()
    assert sorted((r["id"], r["slice"], r["page_number"]) for r in rows) == [
        ("a00", "a", 1), ("a01", "a", 1), ("a02", "a", 1), ("a10", "a", 2), ("a11", "a", 2), ("a30", "a", 4),
        ("c00", "c", 1), ("c01", "c", 1), ("c02", "c", 1), ("c03", "c", 1)]
    assert len(list(tmp_path.iterdir())) == 6
