import random

import numpy as np
import pyarrow as pa

from bazaar.llm import chunks, decontamination, repeats

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ten", "ur") for b in ("ra", "so", "vel", "bin") for c in ("", "da", "gor", "nis", "pe")]


def passage(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "."]) for _ in range(n))


def test_pasted_passages_go_from_all_but_the_first_document(documents):
    rng = random.Random(1)
    shared = passage(rng, 60)
    texts = {k: f"é {passage(rng, 50)} {shared} {passage(rng, 50)}" for k in range(4)}
    docs = documents(*texts.items(), (10, None), (11, ""), (12, passage(rng, 80)), (13, "Short. Short. Short."))
    out = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert out[0].text == texts[0] and out[0].removed == []
    for k in (1, 2, 3):
        (span,) = out[k].removed
        gone = texts[k][span.begin:span.end]
        assert gone in shared and len(gone) > 0.6 * len(shared)
        assert out[k].text == texts[k][:span.begin] + texts[k][span.end:]
    assert out[10].text is None and out[11].text == "" and not out[12].removed and not out[13].removed


def test_copies_lose_all_words_and_repeats_within_a_text_stay_once(documents):
    rng = random.Random(2)
    text, part = passage(rng, 90), passage(rng, 40) + "."
    out = {r.doc_id: r.text for r in repeats.remove_repeats(documents((3, text), (5, text.upper()), (8, f"{part}\n{part}"))).collect()}
    assert out[3] == text and not out[5].strip()
    assert out[8].count(part) == 1 and len(out[8]) < len(part) + 60
    assert repeats.remove_repeats(documents()).count() == 0


def test_repeated_lines_go_whatever_their_length(documents):
    docs = documents((1, "Read more\nfirst own line"), (2, "second own line\n read MORE\nsecond own line"), (3, "Read more"))
    assert {r.doc_id: r.text.split("\n") for r in repeats.remove_repeats(docs).collect()} == {
        1: ["Read more", "first own line"], 2: ["second own line", " "], 3: [""]}


def test_passages_go_from_end_to_end(documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    sign = lambda: chr(rng.randrange(0x4E00, 0x9000))
    rows, want = [], {}
    for k in range(60):
        make, gap = (sign, "") if k % 3 == 0 else (word, " ")
        size = 25 + k % 30
        shared = gap.join(make() for _ in range(size))
        for copy in (0, 100):
            before, after = (gap.join(make() for _ in range(rng.randrange(5, 30))) for _ in range(2))
            rows.append((k + copy, f"{before}{gap}{shared}{gap}{after}"))
            want[k + copy] = f"{before}{gap}{gap}{after}" if copy else rows[-1][1]
    assert {r.doc_id: r.text for r in repeats.remove_repeats(documents(*rows)).collect()} == want


def edits(a, b):
    """Least edits that turn a into any part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def changed(rng, text, n):
    out = list(text)
    for _ in range(n):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice([[], ["x"], ["y", out[at]]])
    return "".join(out)


def test_alignment_equals_full_edit_distance():
    rng = random.Random(3)
    for n in range(7):
        text = passage(rng, 30)
        window = changed(rng, text[60:140], n)
        found, begin, end = decontamination.align(decontamination.normal(window)[0], decontamination.normal(text)[0], 50, 20)
        assert found == edits(window, text)
        assert abs(begin - 60) <= n and abs(end - 140) <= n


def test_edited_and_partial_benchmark_passages_are_found_and_nothing_else(spark, documents):
    rng = random.Random(4)
    items = [passage(rng, 25) for _ in range(8)]
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "tiny"), (0, items[0])], "item_id long, text string")
    rows = [(k, f"{passage(rng, 40)} é {changed(rng, items[k], 3).upper()}\n{passage(rng, 40)}") for k in range(6)]
    half = items[6][:len(items[6]) // 2 + 30]
    docs = documents(*rows, (6, f"{passage(rng, 20)}  {half} {passage(rng, 20)}"), (20, passage(rng, 3000)), (21, None), (22, ""), (None, items[7]), extra="edits")
    out = decontamination.find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in out} == {*((k, k) for k in range(7)), (None, 7)}
    for r in out:
        if r.doc_id is not None and r.doc_id < 6:
            text = rows[r.doc_id][1]
            assert abs(r.begin - text.index("é") - 2) <= 4 and abs(r.end - text.index("\n")) <= 4
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_long_texts_are_searched_to_the_end(spark, documents):
    rng = random.Random(5)
    item = passage(rng, 30)
    for before in (decontamination.SEGMENT - 100, decontamination.SEGMENT + 5):
        text = (passage(rng, 20000)[:before] + " " + item).ljust(before + 400)
        (found,) = decontamination.find_leaks(documents((1, text)), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
        assert (found.begin, found.end, found.edits) == (before + 1, before + 1 + len(item), 0)


def test_chunk_fingerprints_survive_shifts_and_tell_documents_apart():
    rng = random.Random(6)
    a, b = passage(rng, 400), passage(rng, 400)
    prints = chunks.fingerprints(pa.array([a, b, "some words first " + a, a[:len(a) // 2] + b[:len(b) // 2], a, None, "", "x"]))
    near = lambda i, j: chunks.containments(prints[i:i + 1], prints[j:j + 1])[0].as_py()
    assert near(0, 2) > 0.95 and near(0, 1) < 0.05 and 0.4 < near(0, 3) < 0.6
    assert prints[0] == prints[4] == chunks.fingerprints(pa.array([a]))[0]
    assert near(5, 6) == 1 and near(5, 7) == 0 and near(7, 7) == 1


def test_long_texts_have_the_same_chunks_read_in_pieces(monkeypatch):
    text = pa.array([passage(random.Random(7), 2000), "abc"])
    whole, cut = chunks.fingerprints(text), chunks.pieces
    monkeypatch.setattr(chunks, "pieces", lambda starts: cut(starts, 1000))
    assert chunks.fingerprints(text) == whole
    assert np.mean([int(p[-2:], 16) for p in chunks._parts(whole[0].as_py())]) < 64


def test_parts_as_long_as_a_window_are_found_wherever_they_begin():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(60) for _ in range(60)]
    known, found = decontamination.Passages.of(list(enumerate(items))), 0
    for k, item in enumerate(items):
        at = rng.randrange(len(item) - decontamination.WINDOW)
        part = item[at:at + decontamination.WINDOW]
        regions = list(decontamination._regions(f"{text(30)} {changed(rng, part, 2)} {text(30)}", known))
        assert all(r[0] == k for r in regions)
        found += bool(regions)
    assert found >= 57
    assert not list(decontamination._regions(text(3000), known))


def test_the_filter_of_shared_seeds_uses_all_its_room(spark, monkeypatch):
    """Seeds are the least of several hashes; others like them must rarely seem to be in the filter."""
    monkeypatch.setattr(repeats, "FILTER_BITS", 1 << 21)
    seeds = np.random.default_rng(5).integers(0, 1 << 63, (18, 100_000), np.uint64).min(axis=0) << np.uint64(1)
    known = repeats._seed_filter(spark.createDataFrame(pa.table({"unit": seeds[:50_000].view(np.int64)})))
    assert repeats._held(known, seeds[:50_000]).all()
    assert repeats._held(known, seeds[50_000:]).mean() < 0.02
