"""Connected components, found at once and in steps."""

from colophon.llm.components import connected_components, extend_components


def test_later_links_join_components(spark):
    frame = lambda links: spark.createDataFrame(links, "a long, b long")
    first = [(5, 4), (4, 3), (9, 8), (9, 9), (20, 21)]
    later = [(9, 3), (8, 3), (7, 21), (30, 31), (4, 5)]
    known = connected_components(frame(first))
    found = {r.id: r.component for r in extend_components(known, frame(later)).collect()}
    assert found == {4: 3, 5: 3, 8: 3, 9: 3, 20: 7, 21: 7, 31: 30}
    assert extend_components(known, frame([(5, 3)])).count() == known.count() == 4
    assert connected_components(frame([])).isEmpty()
