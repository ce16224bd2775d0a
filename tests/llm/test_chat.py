import hashlib

from hypothesis import given
from hypothesis import strategies as st

from fareline.llm.chat import conversation_events, fold, format_conversations, parse, read_back, render

pieces = st.lists(st.sampled_from(["<s>", "</s>", "<\\s>", "<\\\\/s>", "<n>", "\\", "<", "s>", "\n", "a", "é"])).map("".join)


@given(st.lists(st.tuples(st.one_of(pieces, st.just("assistant")), pieces)))
def test_rendering_is_reversible(messages):
    assert parse(render(messages)[0]) == messages


def test_deltas_edits_and_regenerations():
    """The turns are made up."""
    events = [
        ("message", 0, "user", "Hi"), ("message", 1, "assistant", ""), ("delta", 1, "", "Hel"), ("delta", 1, "", "lo"),
        ("message", 2, "user", "typo"), ("delta", 3, "assistant", "wrong"), ("edit", 2, "", "fixed"),
        ("message", 3, "assistant", "dull"), ("regenerate", 3, "", ""), ("delta", 3, "", "bright"),
    ]
    assert fold(iter(events)) == [("user", "Hi"), ("assistant", "Hello"), ("user", "fixed"), ("assistant", "bright")]


def test_digests_of_a_made_up_table(spark):
    rows = [(2, 1, "assistant", "b</s>é", 0), (2, 0, "user", None, 0), (1, 0, None, "x", 0), (2, 2, "assistant", "c", 0), (2, 2, "assistant", "c", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seq int")
    got = {r.conv_id: r for r in read_back(format_conversations(conversation_events(table))).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[2].turns_sha256 == sha("user\n\nassistant\nb</s>é\nassistant\nc\nassistant\nc\n") and got[2].n_turns == 4
    assert (got[2].loss_chars, got[2].loss_sha256) == (8, sha("b</s>écc"))
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (1, 0, sha(""))
    assert format_conversations(conversation_events(table.limit(0))).count() == 0
