"""Groups of near copies leave the search for links as soon as they are connected."""

from tidemark.llm import similar


def test_connected_groups_leave_before_their_leaders(spark, monkeypatch):
    # made-up texts: near copies of one text with a word of their own, in two lengths that can't be similar
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[: 300 if i % 2 else 120], f"own{i}"])) for i in range(40)]
    left, without = [], similar.without
    monkeypatch.setattr(similar, "without", lambda rest, leaders: left.append(rest.count()) or without(rest, leaders))
    found = similar.link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect()} == {i: i % 2 for i in range(40)}
    assert sum(left) == 0
