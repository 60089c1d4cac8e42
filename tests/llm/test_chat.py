"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import random
from hashlib import sha256

from firstlook.llm import chat
from firstlook.operators import skew
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_digests(rows: list[tuple]) -> list[tuple]:
    """Return the expected digest row for each conversation, excluding ``formatted_chars``."""
    digests = []
    for conv_id in {row[0] for row in rows} - {None}:
        turns = sorted(
            (turn is None, turn or 0, role is None, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return digests


def test_segmented_conversations_round_trip_arbitrary_text(
    table, clashing, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    rng = random.Random(0)
    fragments = [*"<[\\|\n$\U0001f3e0", "</s>", "<s>", "/s>", "<\\/s>"]
    fragments += ["[INST]", "INST]", "<|content|>"]
    roles = ["user", "assistant", "assistant", "</s>\n", None]
    rows = [
        (
            max(n % 9, 4),
            n,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for n in range(400)
    ]
    rows += [
        (1, 0, "user", None),
        (1, None, "assistant", "x" * 300_000),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
    ]
    turns = clashing(chat.with_text_parts(clashing(table(TURNS_SCHEMA, rows))))
    formatted = chat.format_conversations(turns, segment_turns=32)
    assert collect_rows(formatted.selectExpr("max(n_turns)")) == [(32,)]
    assert formatted.filter("contains(text, '[INST]')").isEmpty()
    digests = chat.compute_conversation_digests(formatted)
    assert_same_rows(digests.drop("formatted_chars"), expected_digests(rows))
    assert "Python" not in get_physical_plan(
        digests
    ) and "Arrow" not in get_physical_plan(digests)


def test_attachments_become_ordered_placeholders(table):
    question = [
        {"type": "text", "text": "See <|image|>:"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "Yes"},
        {"type": "image"},
        None,
        {"type": "smell"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    schema = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>"
    [result] = chat.format_conversations(table(schema, rows)).collect()
    assert result.text == (
        "<s>user<|content|>See <\\|image|>:\n<|image|>\n<|audio|>\n<|document|></s>"
        "<s>assistant<|content|>Yes\n<|image|>\n\n<|unknown|></s><s>user<|content|></s>"
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == ["Yes"]
    assert [
        (attachment.type, attachment.uri, attachment.tokens)
        for attachment in result.attachments
    ] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 1),
        ("smell", None, 1),
    ]
    assert all(
        result.text.startswith("<|", attachment.start)
        for attachment in result.attachments
    )
    assert (result.n_turns, result.attachment_tokens) == (3, 555)


def test_empty_input_produces_no_conversations(table):
    assert chat.format_conversations(
        chat.with_text_parts(table(TURNS_SCHEMA, []))
    ).isEmpty()
