from bazaar.llm import chat
from bazaar.llm.chat import CARRIED_TURNS, PART_TURNS, rotate_perspectives

# Invented dialogues, made up for these tests.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "ann", "Hello?"), (1, 2, "bob", "Hi <|end|>"), (1, 3, "ann", None), (1, 2, "bob", "Hi <|end|>"),
    (2, 0, None, "Nobody"), (3, 0, "system", "Alone"), (None, None, "cat", "Lost"), (4, 5, "ann", "one"), (4, 900, "ann", "two"),
]


def test_every_participant_gets_the_dialogue_from_its_side(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, mask string")
    out = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(rows).collect()}
    assert set(out) == {(1, 0, "ann"), (1, 0, "bob"), (None, 0, "cat"), (4, 0, "ann")}
    ann = out[1, 0, "ann"]
    assert ann.text == ("<|system|>\nBe brief.<|end|>\n<|assistant|>\nHello?<|end|>\n"
                        "<|user bob|>\nHi < |end|><|end|>\n<|assistant|>\n<|end|>\n")
    assert [ann.text[m.begin:m.end] for m in ann.mask] == ["Hello?<|end|>\n", "<|end|>\n"]
    bob = out[1, 0, "bob"]
    assert [bob.text[m.begin:m.end] for m in bob.mask] == ["Hi < |end|><|end|>\n"] and "<|user ann|>\nHello?" in bob.text
    assert rotate_perspectives(rows.limit(0)).count() == 0


def test_a_long_dialogue_is_rendered_whole_for_every_speaker(spark):
    # An invented dialogue, made up for this test; cat speaks only once.
    turns = [(1, k, "cat" if k == 5 else ("ann", "bob")[k % 2], f"word {k}.") for k in range(600)]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.part, r.speaker, r.n_turns) for r in out} == {(0, s, 600) for s in ("ann", "bob", "cat")}
    for r in out:
        said = [t[3] + "<|end|>\n" for t in turns if t[2] == r.speaker]
        assert [r.text[m.begin:m.end] for m in r.mask] == said and r.text.count("<|end|>") == 600


def test_later_parts_keep_the_system_turn_and_what_was_said_before(spark, monkeypatch):
    monkeypatch.setattr(chat, "DIALOGUE_TURNS", PART_TURNS)
    # An invented dialogue, made up for this test.
    turns = [(1, 0, "system", "Be brief.")] + [(1, k, ("ann", "bob")[k % 2], f"word {k}.") for k in range(1, 2 * PART_TURNS + 10)]
    out = {(r.part, r.speaker): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {(p, s) for p in range(3) for s in ("ann", "bob")}
    learnt = []
    for (part, _), r in out.items():
        assert r.text.startswith("<|system|>\nBe brief.<|end|>\n") and r.text.count("Be brief.") == 1
        if part:
            assert r.text.split("\n")[3] == f"word {part * PART_TURNS - CARRIED_TURNS}.<|end|>"
        learnt += [r.text[m.begin:m.end] for m in r.mask]
    assert sorted(learnt) == sorted(f"{t[3]}<|end|>\n" for t in turns[1:])


def test_rows_without_conversation_or_number_fill_bounded_parts(spark):
    # Invented turns, made up for this test.
    turns = [(None, None, "ann", f"word {k}.") for k in range(3 * PART_TURNS)] + [(None, 0, "system", f"Rule {k}.") for k in range(2 * PART_TURNS)]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(out) == 3 and max(r.n_turns for r in out) <= PART_TURNS + CARRIED_TURNS
    assert sum(len(r.mask) for r in out) == 3 * PART_TURNS
