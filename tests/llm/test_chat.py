"""Tests for linking replies to their parents by quoted text. All messages are synthetic."""

import random

from tableferry.llm.chat import build_dialogues, link_replies
from tests.llm.corpora import random_words, with_conflicting_columns
from tests.support import assert_same_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def contents(dialogue):
    return [message.content for message in dialogue.messages]


def parents_by_turn(linked_df):
    rows = linked_df.collect()
    turn_by_id = {row.message_id: row.turn for row in rows}
    return [
        (row.turn, turn_by_id.get(row.parent_id), row.quote_level, row.content)
        for row in rows
    ]


def test_links_replies_and_strips_quotes(frame):
    code = "Try:\n```\n>>> Is it raining?\n```\nDone."
    thread = [
        "Is it raining? I left my umbrella at the office today.",
        "What time is lunch?",
        "On Monday, Ann wrote:\r\n> I LEFT my umbrella\r\n> at the office, today\r\n\r\nTake mine.",
        "> > Is it raining?\n> Take mine.\nThanks!\n> never said\n\nBye.",
        ">> What time is lunch?\n> A reply that was lost.\nAt noon.",
        code,
        "> Said only later.\n> Said elsewhere.\nHm.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(thread)]
    linked_df = link_replies(
        frame([*rows, (2, 0, "user", "Said elsewhere.")], MESSAGES_SCHEMA)
    )
    assert_same_rows(
        parents_by_turn(linked_df.filter("conv_id = 1")),
        [
            (0, None, None, thread[0]),
            (1, 0, None, thread[1]),
            (2, 0, 1, "Take mine."),
            (3, 2, 1, "Thanks!\nBye."),
            (4, 1, 2, "At noon."),
            (5, 4, None, code),
            (6, 5, None, "Hm."),
            (7, 6, None, thread[7]),
        ],
    )


def test_splits_reply_tree_into_chains(frame):
    rng = random.Random(0)
    parents = {}
    texts = {}
    chains = []
    bodies = {turn: " ".join(random_words(turn, 8)) for turn in range(120)}
    for turn, body in bodies.items():
        parent = parents[turn] = (
            rng.choice([turn - 1] * 5 + [turn // 2]) if turn else None
        )
        quoted = [f"> {line}" for line in texts.get(parent, "").splitlines()[-3:]]
        texts[turn] = "\n".join([*quoted, body])
        if chain := next((chain for chain in chains if chain[-1] == parent), None):
            chain.append(turn)
        else:
            chains.append([turn])
    messages_df = frame(
        [(7, turn, "user", text) for turn, text in texts.items()], MESSAGES_SCHEMA
    )
    dialogues = build_dialogues(messages_df, part_messages=4).collect()
    turn_by_id = {
        message.message_id: message.turn
        for row in dialogues
        for message in row.messages
    }
    assert_same_rows(
        [
            (row.part, turn_by_id.get(row.replies_to), contents(row))
            for row in dialogues
        ],
        [
            (
                start // 4,
                parents[chain[start]],
                [bodies[turn] for turn in chain[start : start + 4]],
            )
            for chain in chains
            for start in range(0, len(chain), 4)
        ],
    )


def test_handles_edge_case_messages(frame):
    long_text = "word " * 100_000 + "\n" * 5000 + "end"
    rows = [(None, -(2**40), None, None), (None, 4095, "user", "<|im_end|>")]
    rows += [(None, 4096, "bot", ""), rows[1], (1, None, "user", "alone")]
    rows += [(2, 0, "user", "tie"), (2, 0, "bot", "tie")]
    rows += [(3, 0, "user", long_text), (3, None, "bot", ">" * 5000 + " end\nlate")]
    messages_df = with_conflicting_columns(
        frame(rows, MESSAGES_SCHEMA), "message_id", "lines", "level", "content"
    )
    dialogues = build_dialogues(messages_df).collect()
    actual = [(row.conv_id, contents(row)) for row in dialogues]
    expected = [
        (None, ["", "<|im_end|>", ""]),
        (1, ["alone"]),
        (3, [long_text, "late"]),
    ]
    assert_same_rows(actual, expected + [(2, ["tie"])] * 2)
    assert next(row.text for row in dialogues if row.conv_id is None) == (
        "<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n"
        "<|im_start|>bot\n<|im_end|>"
    )


def test_empty_input_returns_no_dialogues(frame):
    assert build_dialogues(frame([], MESSAGES_SCHEMA)).collect() == []
