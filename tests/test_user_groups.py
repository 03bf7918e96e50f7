"""State functions that handle many users in a call, on made-up events."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd

from scoreline.streaming import stateful as st


class State:
    """What a group's state function sees of its state."""

    def __init__(self):
        self.get, self.exists, self.hasTimedOut, self.watermark, self.timeout = None, False, False, 0, None

    def update(self, value):
        self.get, self.exists = value, True

    def remove(self):
        self.get, self.exists = None, False

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        self.timeout = at


def plain_sessions(events: list[tuple[str, int]], gap: int) -> list[tuple]:
    found = []
    for user, at in sorted(events):
        if found and found[-1][0] == user and at - found[-1][2] < gap:
            found[-1] = (user, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((user, at, at, 1))
    return sorted((user, first, last + gap, n) for user, first, last, n in found)


def test_one_call_keeps_the_sessions_of_many_users_apart():
    rng, gap = random.Random(1), 5 * st.MS_PER_MINUTE
    events = [(f"player{rng.randrange(40)}", rng.randrange(200) * gap // 4) for _ in range(1500)]
    frames = [pd.DataFrame(events[i : i + 100], columns=["user", "event_ms"]) for i in range(0, 1500, 100)]
    state, call = State(), st.user_sessions(5)
    assert not list(call((0,), iter(frames[:8]), state)) and not list(call((0,), iter(frames[8:]), state))
    assert state.timeout == min(end for _, _, end, _ in plain_sessions(events, gap)) - 1
    out = []
    for state.watermark in (100 * gap // 4, 1000 * gap):
        state.hasTimedOut = True
        out += [tuple(r) for frame in call((0,), iter([]), state) for r in frame[["user", "first_ms", "end_ms", "events"]].itertuples(index=False)]
    assert sorted(out) == plain_sessions(events, gap) and not state.exists


def test_one_call_counts_many_users():
    rng, slots = random.Random(2), {}
    counter = st.EveryNthTotal(3)
    counter.slots = SimpleNamespace(exists=lambda: bool(slots), getValue=slots.get, updateValue=slots.__setitem__)
    users = [rng.randrange(30) for _ in range(900)]
    events = [(f"player{u}", u % 4, rng.randrange(50), i, i) for i, u in enumerate(users)]
    out, expected, held = [], [], {}
    for i in range(0, 900, 300):
        batch = rng.sample(events[i : i + 300], 300)
        frames = [pd.DataFrame(batch[k : k + 100], columns=["user", "slot", "score", "pub_us", "message_id"]) for k in (0, 100, 200)]
        out += [tuple(r) for frame in counter.handleInputRows((0,), iter(frames), None) for r in frame.itertuples(index=False)]
    for user, _, score, _, _ in events:
        n, total = held.get(user, (0, 0))
        held[user] = n + 1, total + score
        if held[user][0] % 3 == 0:
            expected.append((user, *held[user]))
    assert sorted(out) == sorted(expected) and len(slots) == 4
