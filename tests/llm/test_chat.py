"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from cabstand.llm.chat import (
    ChatTemplate,
    SpecialTokens,
    decode_conversations,
    format_conversations,
)
from cabstand.llm.chat_digests import conversation_digests
from tests.llm.corpora import generate_text, make_df, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_digests(spark, rows, **options):
    formatted_df = format_conversations(
        with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)), **options
    )
    digests_df = conversation_digests(decode_conversations(formatted_df))
    return {row.conv_id: row[1:5] for row in digests_df.collect()}


def expected_digest(*turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


@given(
    st.lists(
        st.sampled_from([*SpecialTokens(), "\\", "<", "s>", "[", "/", "\n", "é"])
    ).map("".join)
)
def test_escape_removes_special_tokens_and_is_reversible(text):
    [escaped] = ChatTemplate().escape([text])
    assert not any(token in escaped for token in SpecialTokens())
    assert ChatTemplate().unescape([escaped]) == [text]


def test_special_tokens_use_reserved_ids_and_loss_mask_covers_answer(spark, tokenizer):
    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    turns_df = make_df(
        spark,
        [(1, 1, "assistant", "No.</s>"), (1, 0, "user", "[INST] ok")],
        TURN_SCHEMA,
    )
    bos, role_start, role_end, turn_end = range(50257, 50261)
    prompt = [
        bos,
        role_start,
        *encode("user"),
        role_end,
        *encode(r"[\INST] ok"),
        turn_end,
    ]
    prompt += [role_start, *encode("assistant"), role_end]
    answer = encode(r"No.<\/s>")

    [row] = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == r"<s>[INST]user[/INST][\INST] ok</s>[INST]assistant[/INST]No.<\/s></s>"
    )
    assert row.input_ids == [*prompt, *answer, turn_end]
    assert row.loss_mask == [False] * len(prompt) + [True] * len(answer) + [False]
    [row_with_turn_end_loss] = format_conversations(
        turns_df, ChatTemplate(learn_turn_end=True)
    ).collect()
    assert row_with_turn_end_loss.loss_mask == [*row.loss_mask[:-1], True]


def test_handles_edge_cases(spark):
    long_text = generate_text(5_000, 1)
    special_text = "<|endoftext|></s>\\ 😀\r\n \\"
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(2, 0, "assistant", special_text)] * 2 + [
        (2, 1, "assistant", ""),
        (2, 2, "[/INST]", "x"),
    ]
    rows += [(None, 0, "user", "who?"), (None, 1, "assistant", long_text)]
    assert collect_digests(spark, rows) == {
        1: expected_digest(("", ""), ("user", "a"), ("user", "b"), ("user", "last")),
        2: expected_digest(*(row[2:] for row in rows[4:8])),
        None: expected_digest(*(row[2:] for row in rows[8:])),
    }
    assert collect_digests(spark, []) == {}
    assert collect_digests(spark, [(1, 0, None, None)]) == {
        1: expected_digest(("", ""))
    }


def test_splits_long_conversation_into_parts_losslessly(spark):
    rows = [
        (n % 7 // 5, n // 2, ("user", "assistant")[n % 2], generate_text(1, n))
        for n in range(70)
    ]
    rows += [(2, 0, "user", "short")]
    turns_df = make_df(spark, rows, TURN_SCHEMA)
    [unsplit] = format_conversations(turns_df).filter("conv_id = 0").collect()
    parts = sorted(
        format_conversations(turns_df, max_part_turns=8).filter("conv_id = 0").collect()
    )
    assert [(row.part, row.n_parts) for row in parts] == [(n, 7) for n in range(7)]
    assert [token for row in parts for token in row.input_ids] == unsplit.input_ids
    assert "".join(row.formatted for row in parts) == unsplit.formatted
    assert collect_digests(spark, rows, max_part_turns=8) == collect_digests(
        spark, rows
    )
