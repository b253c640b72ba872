from __future__ import annotations

import uuid

from invoicelake.llm.components import connected_components


def test_links_are_computed_once(spark, tmp_path):
    """Links may come from costly comparisons, so no task of theirs runs a second time."""
    folder = str(tmp_path)

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                open(f"{folder}/{uuid.uuid4().hex}", "w").close()
            yield batch

    links = spark.createDataFrame([(3, 2), (2, 1), (5, 4), (6, 6), (None, 7)], "a long, b long").coalesce(1)
    found = connected_components(links.mapInArrow(compare, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)}
    assert len(list(tmp_path.iterdir())) == 1
