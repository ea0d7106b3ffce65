"""Chat transcripts to structured turns: a hidden Markov model finds who speaks.

Each line is seen as a speaker marker, if any, and a few traits: a blank line
before it, its length and how it ends. A hidden state says whose turn the line
belongs to and whether it opens the turn. The likeliest path of states (Viterbi)
gives turns and roles, also where markers are missing, unknown or misleading.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
STATES = [(role, opens) for role in ROLES for opens in (True, False)]
#: Names that speaker markers carry.
SPEAKERS = {
    "system": {"system", "instructions", "context"},
    "user": {"user", "human", "me", "you", "customer", "question", "q", "prompt", "instruction", "input", "prompter"},
    "assistant": {"assistant", "ai", "bot", "model", "agent", "answer", "a", "response", "output", "chatbot"},
}
_MARKER = re.compile(
    r"^\s*(?:#{1,6}\s*([^\W\d_][\w .-]{0,30}?)\s*:?\s*$|<\|?\s*([^\W\d_]\w{0,30})\s*\|?>|\[\s*([^\W\d_]\w{0,30})\s*\]:?"
    r"|(?:\*\*|__)([^\W\d_][\w .-]{0,30}?):?(?:\*\*|__):?|([^\W\d_][\w.-]{0,30}(?: [\w.-]{1,30}){0,2})\s*[:>](?!//))\s*")


def marker_name(line: str) -> tuple[str | None, int]:
    """The lower-cased name in a line's speaker marker, None without one; and where the text begins."""
    found = _MARKER.match(line)
    return (next(g for g in found.groups() if g).strip().lower(), found.end()) if found else (None, 0)


def read_marker(line: str) -> tuple[str, int]:
    """The role that a line's speaker marker names, 'other' for unknown names or 'none'; and where the text begins."""
    name, end = marker_name(line)
    if name is None:
        return "none", 0
    return next((role for role, names in SPEAKERS.items() if name in names), "other"), end


def is_speaker(openings: list[str]) -> list[bool]:
    """For each line that opens a turn, whether what looks like a marker with an unknown name is one.

    Unknown names are speakers if they open several turns, and so is the first one
    of a transcript that has such speakers. Any other one is text: "Note: ...".
    """
    names = [marker_name(line)[0] if read_marker(line)[0] == "other" else None for line in openings]
    often = {n for n, times in Counter(names).items() if n and times > 1}
    return [n in often or i == 0 and n is not None and bool(often) for i, n in enumerate(names)]


def observe(lines: list[str]) -> list[tuple[int, int, tuple[tuple[str, str], ...]]]:
    """For every line with text: its number, where text begins after a marker, and its traits."""
    seen, blank = [], False
    for i, line in enumerate(lines):
        if not line.strip():
            blank = True
            continue
        marker, start = read_marker(line)
        end = line.rstrip()[-1]
        seen.append((i, start, (("marker", marker), ("blank before", str(blank)), ("length", str(len(line).bit_length())),
                                ("end", end if end in ".?!:," else "other"))))
        blank = False
    return seen


@dataclass
class TurnModel:
    """Log probabilities: of a first state, of state after state, and of each trait's values by state."""

    first: np.ndarray
    after: np.ndarray
    traits: dict[tuple[str, str], np.ndarray]
    unseen: dict[str, np.ndarray]

    def path(self, seen: list[tuple[int, int, tuple[tuple[str, str], ...]]]) -> list[int]:
        """The likeliest state of each line."""
        back, score = [], self.first
        for i, (_, _, traits) in enumerate(seen):
            if i:
                ways = score[:, None] + self.after
                back.append(ways.argmax(0))
                score = ways.max(0)
            score = score + sum(self.traits.get(t, self.unseen[t[0]]) for t in traits)
        states = [int(score.argmax())]
        for came_from in reversed(back):
            states.append(int(came_from[states[-1]]))
        return states[::-1]

    def turns(self, text: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn, without speaker markers; none for a blank transcript. No other text is left out."""
        lines = (text or "").split("\n")
        seen = observe(lines)
        if not seen:
            return []
        starts = []
        for (line, start, traits), state in zip(seen, self.path(seen)):
            role, opens = STATES[state]
            if not starts or opens or starts[-1][0] != role:
                starts.append((role, line, start))
        speakers = is_speaker([lines[line] for _, line, _ in starts])
        starts = [(role, line, start if named or read_marker(lines[line])[0] != "other" else 0)
                  for (role, line, start), named in zip(starts, speakers)]
        stops = [line for _, line, _ in starts[1:]] + [len(lines)]
        return [(role, "\n".join([lines[at][start:], *lines[at + 1:stop]]).strip())
                for (role, at, start), stop in zip(starts, stops)]


def fit_turn_model(labelled: DataFrame) -> TurnModel:
    """Count states and traits over all rows (conv_id, turn, role, raw).

    ``raw`` is a turn as it stands in its transcript, marker included. Rows with
    another role than system, user or assistant, or without text, are left out.
    """

    def count(batches):
        number = defaultdict(int)
        for batch in batches:
            for role, before, raw in zip(*(c.to_pylist() for c in batch.columns)):
                state = None
                for _, _, traits in observe(raw.decode("utf-8", "replace").split("\n")):
                    now = 2 * ROLES.index(role) + (state is not None)
                    came = state if state is not None else 2 * ROLES.index(before) if before else -1
                    number["step", str(came), now] += 1
                    for kind, value in traits:
                        number[kind, value, now] += 1
                    state = now
        keys = list(number)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                          pa.array([k[2] for k in keys], pa.int32()), pa.array(number.values(), pa.int64())],
                                         ["kind", "value", "state", "n"])

    before = F.expr("lag(role) OVER (PARTITION BY conv_id ORDER BY turn)")
    known = labelled.where(F.col("role").isin(ROLES) & F.col("raw").isNotNull()).select("role", before.alias("b"), F.col("raw").cast("binary"))
    counts = known.mapInArrow(count, "kind string, value string, state int, n long").groupBy(
        "kind", "value", "state").agg(F.sum("n").alias("n")).collect()  # traits have few values, whatever the input
    n = len(STATES)
    first, after, traits = np.ones(n), np.full((n, n), 0.5), defaultdict(lambda: np.full(n, 0.5))
    for role, name in enumerate(ROLES):  # what markers mean holds before any row is seen
        traits["marker", name][2 * role] += 20
        traits["marker", "none"][2 * role + 1] += 20
        after[2 * role:2 * role + 2, 2 * role + 1] += 20
    for row in counts:
        if row.kind != "step":
            traits[row.kind, row.value][row.state] += row.n
        elif row.value == "-1":
            first[row.state] += row.n
        else:
            after[int(row.value), row.state] += row.n
    # A turn can end after its first or a later line: both lead to the same openings.
    opening = np.arange(n) % 2 == 0
    for role in range(len(ROLES)):
        after[2 * role + 1, opening] = after[2 * role, opening]
    total = {kind: sum(v for k, v in traits.items() if k[0] == kind) + 0.5
             for kind in ("marker", "blank before", "length", "end")}
    return TurnModel(np.log(first / first.sum()), np.log(after / after.sum(1, keepdims=True)),
                     {k: np.log(v / total[k[0]]) for k, v in traits.items()},
                     {kind: np.log(0.5 / t) + np.zeros(n) for kind, t in total.items()})


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical text of a conversation, each turn between marks of its own."""
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def format_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """conv_id, n_turns, roles, texts and chat (the canonical text) of each transcript (conv_id, text).

    Null and blank transcripts give no turns and an empty chat. Bytes that are not
    UTF-8 become U+FFFD. Repeated rows stay; other columns are left out.
    """

    def parse(batches):
        for batch in batches:
            found = [model.turns(t.decode("utf-8", "replace") if t else None) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t) for t in found], pa.int32()),
                 pa.array([[r for r, _ in t] for t in found], pa.list_(pa.string())),
                 pa.array([[x for _, x in t] for t in found], pa.list_(pa.string())),
                 pa.array([render(t) for t in found], pa.string())], ["conv_id", "n_turns", "roles", "texts", "chat"])

    return transcripts.select(F.col("conv_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        parse, "conv_id long, n_turns int, roles array<string>, texts array<string>, chat string")
