import numpy as np
import pytest

from bazaar.llm.lines import drop_common_lines
from bazaar.llm.sharding import assign_shards, permute, restore


def test_common_lines_go_and_others_keep_their_order(documents):
    rows = [(k, f"  SHARED line\t\nown {k}\n\nshared LINE") for k in range(3)]
    docs = documents(*rows, (7, None), (8, ""), (9, "Éa"), (None, "éa"), extra="n_lines")
    out = {r.doc_id: r for r in drop_common_lines(docs, min_docs=3).collect()}
    assert [out[k].text for k in range(3)] == [f"own {k}\n" for k in range(3)]
    assert (out[0].n_lines, out[0].n_dropped) == (4, 2)
    assert (out[7].text, out[7].n_lines, out[8].text) == ("", 1, "")
    assert (out[9].text, out[None].text) == ("Éa", "éa")


def test_lines_repeated_in_one_document_count_once_and_copies_count_each(documents):
    once = drop_common_lines(documents((1, "a\na\na"), (2, "b")), min_docs=2).collect()
    assert {r.text for r in once} == {"a\na\na", "b"}
    copies = drop_common_lines(documents((1, "a\nb"), (1, "a\nb")), min_docs=2).collect()
    assert [(r.text, r.n_dropped) for r in copies] == [("", 2)] * 2


def test_documents_mostly_made_of_common_lines_can_stay_whole(documents):
    docs = documents((1, "a\nb\nc"), (2, "a\nb\nd"), (3, "a\nx\ny"))
    out = {r.doc_id: r.text for r in drop_common_lines(docs, min_docs=2, max_share=0.5).collect()}
    assert out == {1: "a\nb\nc", 2: "a\nb\nd", 3: "x\ny"}


def test_a_text_of_its_own_between_many_common_lines_loses_them(documents):
    own = "a long paragraph that stands nowhere else " * 5
    docs = documents((1, f"a\nb\nc\n{own}"), (2, f"a\nb\nc\n{own.upper()}2"), (3, "a\nb\nc"))
    out = {r.doc_id: r.text for r in drop_common_lines(docs, min_docs=2, max_share=0.95).collect()}
    assert out == {1: own, 2: f"{own.upper()}2", 3: "a\nb\nc"}


def test_no_documents(documents):
    assert drop_common_lines(documents()).count() == 0
    assert assign_shards(documents(), 4, order_by=["doc_id"]).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_moves_every_number_to_its_own_place_and_back(total):
    places = permute(np.arange(total), total, seed=5)
    assert sorted(places) == list(range(total))
    assert (restore(places, total, seed=5) == np.arange(total)).all()
    if total > 100:
        assert (permute(np.arange(total), total, seed=6) != places).mean() > 0.9


def test_shards_are_even_gapless_and_the_same_for_any_partitioning(documents):
    docs = documents(*[(k, str(k)) for k in range(101)], (None, "n"), (5, "5"), extra="shard")
    out = assign_shards(docs.repartition(7), 4, order_by=["doc_id", "text"], seed=3)
    again = assign_shards(docs.coalesce(1), 4, order_by=["doc_id", "text"], seed=3)
    rows = out.collect()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (25, 26)
    assert sorted(map(str, rows)) == sorted(map(str, again.collect()))
    number = restore(np.array([r.slot * 4 + r.shard for r in rows]), 103, seed=3)
    assert number.tolist() == [r.row_number for r in rows]
