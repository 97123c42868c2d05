"""Prompts, completions and masks; the conversations are made up for the tests."""

import pytest

from flowpanel.llm.preferences import preference_pairs


@pytest.fixture
def turns(spark):
    def build(rows):
        return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    return build


def by_id(df):
    return {r.conv_id: r for r in df.collect()}


def trained(pieces):
    return "".join(p.text for p in pieces if p.trained)


def test_common_turns_become_the_prompt(turns):
    shared = [(1, 0, "user", "hello"), (1, 1, "assistant", "hi")]
    chosen = turns([*shared, (1, 2, "user", "why"), (1, 3, "assistant", "because")])
    rejected = turns([*shared, (1, 2, "user", "why"), (1, 3, "assistant", "no idea"), (1, 4, "user", "oh")])
    row = by_id(preference_pairs(chosen, rejected))[1]
    assert row.n_prompt_turns == 3
    assert row.prompt == "<|user|>\nhello<|end|>\n<|assistant|>\nhi<|end|>\n<|user|>\nwhy<|end|>\n"
    assert [p.text for p in row.chosen] == ["<|assistant|>\n", "because<|end|>\n"]
    assert trained(row.chosen) == "because<|end|>\n"
    assert trained(row.rejected) == "no idea<|end|>\n"


def test_odd_rows(turns):
    same = [(2, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", None)]
    chosen = turns([*same, (3, 0, None, "only here"), (None, 0, "user", "no id"), (4, None, "user", "no turn")])
    rejected = turns([*same, (None, 0, "user", "other")])
    rows = by_id(preference_pairs(chosen, rejected))
    assert (rows[2].n_prompt_turns, rows[2].chosen, rows[2].rejected) == (2, [], [])
    assert (rows[3].prompt, rows[3].rejected) == ("", [])
    assert rows[None].n_prompt_turns == 0 and rows[None].rejected[1].text == "other<|end|>\n"
    assert rows[4].n_prompt_turns == 0


def test_long_conversations_are_one_example(turns):
    long = [(1, i, "assistant" if i % 2 else "user", f"words {i}") for i in range(1000)]
    other = [*long[:700], (1, 700, "user", "x"), (1, 1400, "assistant", "y")]
    (row,) = preference_pairs(turns(long), turns(other)).collect()

    def rendered(rows):
        return "".join(f"<|{role}|>\n{text}<|end|>\n" for _, _, role, text in rows)

    assert row.n_prompt_turns == 700 and row.prompt == rendered(long[:700])
    assert "".join(p.text for p in row.chosen) == rendered(long[700:])
    assert "".join(p.text for p in row.rejected) == rendered(other[700:])
    assert trained(row.chosen) == "".join(f"words {i}<|end|>\n" for i in range(701, 1000, 2))


def test_empty_tables(turns):
    assert preference_pairs(turns([]), turns([])).count() == 0
