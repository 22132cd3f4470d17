"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

from rowgraft.errors import ConfigurationError
from rowgraft.llm.byte_level import DEFAULT_TOKENIZER
from rowgraft.llm.chat_format import audit_conversations, format_conversations
from rowgraft.llm.chat_template import END, MARKERS, SEPARATOR, ChatTemplate, Turn
from rowgraft.llm.queries import conversation_report, read_corpus_table
from rowgraft.llm.queries_sql import CONVERSATION_DIGESTS_SQL
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, sha256_hex, random_text, vocabulary_path

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate(vocabulary_path(DEFAULT_TOKENIZER).read_bytes())


def expected_audit_row(conv_id: int | None, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256_hex(transcript),
        len(loss_text),
        sha256_hex(loss_text),
    )


def test_template_renders_text_and_loss_mask(template):
    turns = [Turn("user", "hi <|im_end|>"), Turn("assistant", "hello")]
    text, ids, mask = template.format(turns, {"assistant"}, learn_end=True)
    assert text == (
        "<|im_start|>user<|im_sep|>hi <\\|im_end|><|im_end|>"
        "<|im_start|>assistant<|im_sep|>hello<|im_end|>"
    )
    assert mask.tolist() == [False] * (len(ids) - 2) + [True] * 2
    assert template.loss_text(ids, mask) == "hello<|im_end|>"


def test_special_token_injection_does_not_corrupt_turns_or_loss_mask(template):
    rng = random.Random(1)
    fragments = [*MARKERS, "<|endoftext|>", "assistant", *"<<\\\\||> \n\n🙂é"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    for _ in range(1000):
        turns = [
            Turn(rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(3)
        ]
        text, ids, mask = template.format(turns, {"assistant"}, learn_end=False)
        assert text.count("<|") == 9 and template.turns(ids) == turns
        expected_loss_text = "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert template.loss_text(ids, mask) == expected_loss_text


def test_batch_formatting_matches_reference_tokenizer_ids_and_offsets(template):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(DEFAULT_TOKENIZER)))
    tokenizer.add_special_tokens(list(MARKERS))
    rng = random.Random(4)
    fragments = [*MARKERS, *" \n\t\xa0\u3000.,'|<>é世🙂5s", " the", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1000)]
    chats = [
        [Turn("user", rng.choice(texts)), Turn("assistant", text)] for text in texts
    ]
    columns = template.format_all(chats, {"assistant"}, learn_end=False)
    for text, ids, mask in zip(
        *(values.to_pylist() for values in columns), strict=True
    ):
        encoded = tokenizer.encode(text, add_special_tokens=False)
        start, end = text.rindex(SEPARATOR) + len(SEPARATOR), text.rindex(END)
        assert ids == encoded.ids
        assert mask == [
            start <= token_start < end for token_start, _ in encoded.offsets
        ]


def test_edge_case_rows_round_trip_in_deterministic_order(cluttered):
    edge_cases = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, random_text(random.Random(2), 30_000)]
    ]
    tied = [
        (0, None, "x"),
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", None),
    ]
    tied += [(10**15, "user", "late"), (None, "assistant", "last")]
    rows = [(1, index - 3, *turn) for index, turn in enumerate(edge_cases)]
    rows += [(None, *turn) for turn in tied]
    report_df = conversation_report(cluttered(SCHEMA, rows[::-1])).drop(
        "formatted_chars", "n_tokens"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            expected_audit_row(1, edge_cases),
            expected_audit_row(None, [turn[1:] for turn in tied]),
        ]
    )
    assert conversation_report(cluttered(SCHEMA, [])).collect() == []


def test_split_conversation_concatenates_to_unsplit_output(cluttered):
    rng = random.Random(3)
    turns = [
        (["user", "assistant"][index % 2], random_text(rng, 9)) for index in range(200)
    ]
    df = cluttered(SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)])
    (unsplit,) = format_conversations(df).collect()
    split_df = format_conversations(df, section_chars=4000, part_chars=1000)
    parts = sorted(split_df.collect())
    assert len(parts) > 12 and "".join(part.text for part in parts) == unsplit.text
    for name in ("token_ids", "loss_mask"):
        assert [value for part in parts for value in part[name]] == unsplit[name]
    assert to_multiset(audit_conversations(split_df)) == to_multiset(
        [(*expected_audit_row(1, turns), len(unsplit.text), len(unsplit.token_ids))]
    )


@pytest.mark.usefixtures("any_size")
def test_splits_conversations_by_size_regardless_of_turn_numbers(cluttered):
    short_chats = {
        1: [0, 1],
        2: [0, 1_700_000_000_000],
        3: [0, None],
        4: [None],
        None: [-1, 0],
    }
    chats = {**short_chats, 5: range(9), 6: [7] * 300, 7: [None] * 300}
    turn = ("assistant", "ok")
    rows = [
        (key, number, *turn)
        for key, turn_numbers in chats.items()
        for number in turn_numbers
    ]
    formatted_df = format_conversations(
        cluttered(SCHEMA, rows), section_chars=3000, part_chars=200
    )
    parts = formatted_df.select("conv_id", "section", "is_whole").collect()
    assert {key for key, _, is_whole in parts if is_whole} == set(short_chats)
    assert all(
        len({part.section for part in parts if part.conv_id == key}) > 3
        for key in (6, 7)
    )
    report_df = audit_conversations(formatted_df).drop("formatted_chars", "n_tokens")
    assert to_multiset(report_df) == to_multiset(
        [
            expected_audit_row(key, [turn] * len(turn_numbers))
            for key, turn_numbers in chats.items()
        ]
    )


def test_sample_conversations_round_trip(spark, small_extract):
    report_df = conversation_report(
        read_corpus_table(spark, small_extract, "conversations")
    )
    digests_df = report_df.drop("formatted_chars", "n_tokens")
    assert_matches_sql(digests_df, small_extract, CONVERSATION_DIGESTS_SQL)


def test_rejects_lossy_tokenizer():
    with pytest.raises(ConfigurationError):
        ChatTemplate(vocabulary_path("word_bpe_49k.json").read_bytes())
