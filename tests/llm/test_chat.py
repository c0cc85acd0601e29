"""Tests for rendering dialogues from each speaker's perspective. All chat turns are synthetic."""

import re

from quotevane.llm import queries, queries_sql
from quotevane.llm.chat import ChatFormat, render_perspectives
from tests.compare import run_sql
from tests.llm.made_up import with_clashing_columns
from tests.made_up import table
from tests.measures import measured
from tests.settings import TIGHT_LIMITS, settings

COMPACT_FORMAT = ChatFormat(begin="[", end="]")


def collect_rotated_perspectives(spark, turns, chat_format=COMPACT_FORMAT):
    turns_df = table(spark, "conv_id long, turn long, role string, text string", turns)
    return sorted(
        render_perspectives(with_clashing_columns(turns_df), form=chat_format).collect()
    )


def masked(view):
    return [view.text[start:end] for start, end in view.loss_spans]


def reference_rendering(messages, perspective):
    """Return the expected text, turn mask and loss spans for ``(speaker, text)`` messages."""
    text, spans = "", []
    for speaker, content in messages:
        roles = {perspective: "assistant", "system": "system"}
        text += f"[{roles.get(speaker, f'user name={speaker}')}\n"
        spans += [(len(text), len(text) + len(content) + 1)] * (speaker == perspective)
        text += f"{content}]\n"
    return text, [speaker == perspective for speaker, _ in messages], spans


def test_renders_each_speaker_as_assistant_once(spark):
    messages = [
        ("system", "Hush"),
        ("ada", "Hi \U0001f600"),
        ("bo", "Yo"),
        ("cy", "?"),
        ("ada", "!"),
    ]
    ada, bo, cy = collect_rotated_perspectives(
        spark, [(1, turn, *msg) for turn, msg in enumerate(messages)][::-1]
    )
    headers = [
        "[system",
        "[user name=ada",
        "[assistant",
        "[user name=cy",
        "[user name=ada",
    ]
    assert bo.text.splitlines()[::2] == headers
    assert ada.turn_mask == [False, True, False, False, True]
    assert list(map(masked, [ada, bo, cy])) == [
        ["Hi \U0001f600]", "!]"],
        ["Yo]"],
        ["?]"],
    ]


def test_renders_edge_case_turns_deterministically(both_paths, spark):
    turns = [
        (1, None, "a", "last"),
        (1, 0, None, None),
        (1, 1, "a", "y"),
        (1, 1, "a", "x"),
    ]
    turns += [(1, 2, "b]\n[c", "] [assistant")] * 2 + [
        (None, 0, "a", ""),
        (2, 0, "system", ""),
    ]
    turns += [(3, 0, "a", "z" * 1_000_000)]
    assert [
        (*view[:3], masked(view)) for view in collect_rotated_perspectives(spark, turns)
    ] == [
        (1, 0, "a", ["x]", "y]", "last]"]),
        (1, 0, "b   c", ["   assistant]"] * 2),
        (1, 0, "unknown", ["]"]),
        (3, 0, "a", ["z" * 1_000_000 + "]"]),
    ]
    assert collect_rotated_perspectives(spark, []) == []


def test_splits_long_dialogue_without_dropping_turns(both_paths, spark):
    turns = [(1, turn, f"s{turn % 3}", str(turn)) for turn in range(50)] + [
        (1, 7, "s1", "7")
    ] * 30
    views = collect_rotated_perspectives(
        spark, turns, ChatFormat("[", "]", max_turns=6)
    )
    assert max(len(view.turn_mask) for view in views) == 6
    for name in ("s0", "s1", "s2"):
        loss_texts = [
            text for view in views if view.perspective == name for text in masked(view)
        ]
        assert loss_texts == [
            f"{text}]" for _, _, role, text in sorted(turns) if role == name
        ]


def test_parts_concatenate_to_full_dialogue_for_each_speaker(both_paths, spark):
    def build_dialogue(n_turns):
        middle = [(f"s{turn % 2}", "é" * (turn % 9)) for turn in range(n_turns - 4)]
        opening = [("system", "Begin"), ("early", "x" * 9_000)]
        return [*opening, *middle, ("late", "!"), ("system", "End")]

    dialogues = {n_turns: build_dialogue(n_turns) for n_turns in (511, 512, 513, 5_000)}
    turns = [
        (n, turn, *msg)
        for n, messages in dialogues.items()
        for turn, msg in enumerate(messages)
    ]
    views = collect_rotated_perspectives(
        spark, turns, ChatFormat("[", "]", max_bytes=8_000)
    )
    assert max(len(view.turn_mask) for view in views) == 512
    for conv_id, messages in dialogues.items():
        for name in ("early", "late", "s0", "s1"):
            parts = [
                view
                for view in views
                if (view.conv_id, view.perspective) == (conv_id, name)
            ]
            assert [view.part for view in parts] == list(range(len(parts))) and len(
                parts
            ) > 1
            assert reference_rendering(messages, name) == (
                "".join(view.text for view in parts),
                [is_assistant for view in parts for is_assistant in view.turn_mask],
                [
                    (v.start + start, v.start + end)
                    for v in parts
                    for start, end in v.loss_spans
                ],
            )


def test_distributes_skewed_dialogue_across_tasks(spark):
    turns = [(1, turn, f"s{turn % 3}", "hm") for turn in range(2_000)]
    with settings(spark, TIGHT_LIMITS), measured(spark) as metrics:
        collect_rotated_perspectives(spark, turns, ChatFormat(max_turns=20))
    assert metrics.most_rows_in_a_task < 1_000


def test_query_matches_sql_with_one_shuffle_and_no_python_udfs(
    spark, medium_dir, capsys
):
    result = queries.chat_perspectives(spark, medium_dir)
    expected = run_sql(f"{queries_sql.CHAT_PERSPECTIVES} ORDER BY 1, 2, 3", medium_dir)
    assert [
        row.asDict(True) for row in sorted(result.collect())
    ] == expected.to_pylist()
    queries.chat_perspectives(spark, medium_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
