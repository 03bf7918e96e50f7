"""State functions of the live jobs.

Windowed totals and leaderboard panes keep a state entry for each key
(``transformWithStateInPandas``). Users are handled many at a time, in groups by the hash
of their name, because a call costs far more than a user's few rows. Times in keys and rows are epoch
milliseconds (``*_ms``) or microseconds (``*_us``) so no time-zone conversion happens
in Python. Work per call is vectorised with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

MS_PER_MINUTE = 60_000
ROWS_PER_FRAME = 10_000  # final rows of a window that are in memory at a time
KEYS_PER_ENTRY = 500  # sums that one call writes to the state


def _concat(frames) -> pd.DataFrame | None:
    frames = [f for f in frames if len(f)]
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)


def running_within(codes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the 1-based count and the running sum of ``values`` among earlier
    rows with the same code, in row order (vectorised; rows keep their order)."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    sorted_codes = codes[order]
    sorted_values = values[order]
    starts = np.ones(n, dtype=bool)
    starts[1:] = sorted_codes[1:] != sorted_codes[:-1]
    idx = np.arange(n)
    first = np.maximum.accumulate(np.where(starts, idx, 0))
    csum = np.cumsum(sorted_values)
    counts = np.empty(n, dtype=np.int64)
    sums = np.empty(n, dtype=np.int64)
    counts[order] = idx - first + 1
    sums[order] = csum - (csum - sorted_values)[first]
    return counts, sums


class WindowKeys(StatefulProcessor):
    """The keys of one (window_ms, bucket) group of a stream.

    Each key has a state entry of its own: a micro-batch reads and writes those it has
    rows for, however many the window holds. Only closing walks over all of them, a
    frame of rows at a time. The window closes when the watermark, which runs
    ``disorder`` behind broker time, reaches its end. It then stays as a mark until
    messages out of order can't reach it any more, so that it closes once.
    """

    key_schema: str
    value_schema: str

    def __init__(self, window_minutes: int, disorder_minutes: int, lateness_minutes: int = 0):
        self.width = window_minutes * MS_PER_MINUTE
        self.disorder = disorder_minutes * MS_PER_MINUTE
        self.lateness = lateness_minutes * MS_PER_MINUTE

    def init(self, handle) -> None:
        self.handle = handle
        self.keys = handle.getMapState("keys", self.key_schema, self.value_schema)
        self.closed = handle.getValueState("closed", "closed boolean")

    def final_rows(self, window_ms: int) -> Iterator[pd.DataFrame]:
        """What the window gives when it closes."""
        raise NotImplementedError

    def entries(self) -> Iterator[list[tuple[tuple, tuple]]]:
        """All keys with their values, in lists of bounded length."""
        rest = self.keys.iterator()
        while block := list(islice(rest, ROWS_PER_FRAME)):
            yield block

    def settle(self, window_ms: int, now: int, due: bool = False) -> Iterator[pd.DataFrame]:
        """Close the window if it is ``due`` or its time has come; set the next timer."""
        end = window_ms + self.width
        forget = end + self.lateness + self.disorder
        if not self.closed.exists():
            if now < end and not due:
                self.handle.registerTimer(end - 1)
                return
            yield from self.final_rows(window_ms)
            self.closed.update((True,))
            if not self.lateness:
                self.keys.clear()
        if now < forget:
            self.handle.registerTimer(forget - 1)
        else:
            self.keys.clear()
            self.closed.clear()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.settle(int(key[0]), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


class ClosingSums(WindowKeys):
    """Sums of ``score`` per ``key_names``, given out when their window closes:
    ``window_ms``, the key columns and ``total_score``.

    A micro-batch adds its own sums to the state, ``KEYS_PER_ENTRY`` in each entry, and
    reads none. A key therefore has a row for every micro-batch that held it; whoever
    takes the rows adds them up.
    """

    def __init__(self, key_names: list[str], window_minutes: int, disorder_minutes: int):
        super().__init__(window_minutes, disorder_minutes)
        self.key_names = key_names

    def init(self, handle) -> None:
        self.handle = handle
        self.keys = handle.getListState("sums", ", ".join(f"{k} array<string>" for k in self.key_names) + ", totals array<long>")
        self.closed = handle.getValueState("closed", "closed boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.closed.exists():
            return
        for data in rows:
            sums = data.groupby(self.key_names, sort=False, as_index=False)["score"].sum()
            columns = [sums[c].tolist() for c in (*self.key_names, "score")]
            self.keys.appendList([tuple(c[i : i + KEYS_PER_ENTRY] for c in columns) for i in range(0, len(sums), KEYS_PER_ENTRY)])
        yield from self.settle(int(key[0]), timerValues.getCurrentWatermarkInMs())

    def final_rows(self, window_ms: int) -> Iterator[pd.DataFrame]:
        rest = self.keys.get()
        while entries := list(islice(rest, ROWS_PER_FRAME // KEYS_PER_ENTRY)):
            *names, totals = (list(chain.from_iterable(c)) for c in zip(*entries))
            yield pd.DataFrame({"window_ms": window_ms, **dict(zip(self.key_names, names)), "total_score": np.array(totals, dtype=np.int64)})


class TeamPanes(WindowKeys):
    """Leaderboard panes of teams.

    Per team: while the window is open (broker time < end + disorder) an EARLY
    row at every ``early_every``-th event; one ON_TIME row when the window closes;
    while late (broker time < end + disorder + lateness) a LATE row at every
    ``late_every``-th late event. Rows are cumulative totals numbered per team by
    ``pane_index``. Rows are taken in publish order, so a batch holds its on-time
    rows first; the first row published at or after end + disorder shows that the
    window closed.
    """

    key_schema = "team string"
    value_schema = "total long, open_n long, late_n long, pane int"
    OPEN, LATE = 1, 2  # places in the value

    def __init__(self, window_minutes: int, disorder_minutes: int, lateness_minutes: int,
                 early_every: int = 10, late_every: int = 20):
        super().__init__(window_minutes, disorder_minutes, lateness_minutes)
        self.early_every, self.late_every = early_every, late_every

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        window_ms, data = int(key[0]), _concat(rows)
        if data is None:
            return
        order = np.lexsort((data["message_id"].to_numpy(), data["pub_us"].to_numpy()))
        names = data["team"].to_numpy()[order]
        scores = data["score"].to_numpy(dtype=np.int64)[order]
        pubs = data["pub_us"].to_numpy()[order]
        closes_us = (window_ms + self.width + self.disorder) * 1000
        split = 0 if self.closed.exists() else int(np.searchsorted(pubs, closes_us, side="left"))
        if split:
            yield self.count(window_ms, names[:split], scores[:split], self.OPEN, self.early_every, "EARLY")
        yield from self.settle(window_ms, timerValues.getCurrentWatermarkInMs(), due=split < len(names))
        if split < len(names) and self.lateness and self.closed.exists():
            yield self.count(window_ms, names[split:], scores[split:], self.LATE, self.late_every, "LATE")

    def count(self, window_ms: int, names: np.ndarray, scores: np.ndarray, slot: int, every: int,
              timing: str) -> pd.DataFrame:
        """Count ``scores`` (arrival order) into place ``slot`` of each team; a pane at
        every ``every``-th event."""
        codes, teams = pd.factorize(names)
        known = self.keys.exists()
        values = [list((known and self.keys.getValue((team,))) or (0, 0, 0, 0)) for team in teams]
        counts, totals = running_within(codes, scores)
        counts += np.array([v[slot] for v in values], dtype=np.int64)[codes]
        totals += np.array([v[0] for v in values], dtype=np.int64)[codes]
        panes = []
        for i in np.flatnonzero(counts % every == 0).tolist():
            value = values[codes[i]]
            panes.append((teams[codes[i]], value[3], int(totals[i])))
            value[3] += 1
        last = np.zeros(len(teams), dtype=np.int64)
        last[codes] = np.arange(len(codes))
        for team, value, i in zip(teams, values, last.tolist()):
            value[0], value[slot] = int(totals[i]), int(counts[i])
            self.keys.updateValue((team,), tuple(value))
        return self.frame(window_ms, panes, timing)

    def final_rows(self, window_ms: int) -> Iterator[pd.DataFrame]:
        for block in self.entries():
            on_time = [(name, value) for (name,), value in block if value[self.OPEN]]
            yield self.frame(window_ms, [(name, pane, total) for name, (total, _, _, pane) in on_time], "ON_TIME")
            if self.lateness:  # late panes go on counting
                for name, (total, open_n, late_n, pane) in on_time:
                    self.keys.updateValue((name,), (total, open_n, late_n, pane + 1))

    @staticmethod
    def frame(window_ms: int, panes: list[tuple[str, int, int]], timing: str) -> pd.DataFrame:
        teams, numbers, totals = zip(*panes) if panes else ((), (), ())
        return pd.DataFrame({
            "window_ms": np.full(len(panes), window_ms, dtype=np.int64),
            "team": pd.Series(teams, dtype=object),
            "pane_index": np.array(numbers, dtype=np.int32),
            "timing": pd.Series([timing] * len(panes), dtype=object),
            "total_score": np.array(totals, dtype=np.int64),
        })


TEAM_PANES_OUTPUT = "window_ms long, team string, pane_index int, timing string, total_score long"


class EveryNthTotal(StatefulProcessor):
    """Cumulative (count, total) per user in arrival order; a row at every ``every``-th
    event. Rows carry ``pub_us`` and ``message_id`` for ordering inside a batch.

    A group's users are stored in slots by ``slot``, a finer hash of their name. A
    micro-batch reads and writes the slots that it has rows for, each once.
    """

    def __init__(self, every: int = 10):
        self.every = every

    def init(self, handle) -> None:
        self.slots = handle.getMapState("slots", "slot int", "users array<string>, counts array<long>, totals array<long>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        data = _concat(rows)
        if data is None:
            return
        order = np.lexsort((data["message_id"].to_numpy(), data["pub_us"].to_numpy()))
        codes, users = pd.factorize(data["user"].to_numpy()[order])
        counts, totals = running_within(codes, data["score"].to_numpy(dtype=np.int64)[order])
        last, slots = np.zeros((2, len(users)), dtype=np.int64)
        last[codes] = np.arange(len(codes))
        slots[codes] = data["slot"].to_numpy()[order]
        before = np.zeros((2, len(users)), dtype=np.int64)
        known = self.slots.exists()
        by_slot = np.argsort(slots, kind="stable")
        for members in np.split(by_slot, np.flatnonzero(np.diff(slots[by_slot])) + 1):
            slot = (int(slots[members[0]]),)
            stored = self.slots.getValue(slot) if known else None
            held = {user: (n, total) for user, n, total in zip(*stored)} if stored else {}
            for i in members.tolist():
                n, total = before[:, i] = held.get(users[i], (0, 0))
                held[users[i]] = n + int(counts[last[i]]), total + int(totals[last[i]])
            self.slots.updateValue(slot, (list(held), *map(list, zip(*held.values()))))
        counts, totals = counts + before[0, codes], totals + before[1, codes]
        hit = counts % self.every == 0
        if hit.any():
            yield pd.DataFrame({"user": users[codes[hit]], "event_count": counts[hit], "total_score": totals[hit]})

    def close(self) -> None:
        pass


EVERY_NTH_OUTPUT = "user string, event_count long, total_score long"


def join_sessions(sessions: pd.DataFrame, gap: int) -> pd.DataFrame:
    """``user, first, last, n`` with those of a user that are closer than ``gap`` made one."""
    codes, users = pd.factorize(sessions["user"].to_numpy())
    order = np.lexsort((sessions["first"].to_numpy(), codes))
    codes = codes[order]
    first, last, n = (sessions[c].to_numpy(dtype=np.int64)[order] for c in ("first", "last", "n"))
    # The latest end so far of the same user, by its rank among all ends.
    ends, rank = np.unique(last, return_inverse=True)
    latest = ends[np.maximum.accumulate(codes * len(ends) + rank) - codes * len(ends)]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (first[1:] - latest[:-1] >= gap)
    at = np.flatnonzero(new)
    return pd.DataFrame({"user": users[codes[at]], "first": first[at], "last": np.maximum.reduceat(last, at), "n": np.add.reduceat(n, at)})


def user_sessions(gap_minutes: float):
    """Sessions of a group of users, each emitted once when the watermark reaches its end
    (last event + gap); events closer than ``gap`` join a session. State holds the
    open sessions of the group."""
    gap = int(round(gap_minutes * MS_PER_MINUTE))

    def fn(key, frames, state):
        names = ["user", "first", "last", "n"]
        sessions = pd.DataFrame(dict(zip(names, state.get))) if state.exists else None
        if not state.hasTimedOut:
            for data in frames:  # one at a time: only sessions are kept, not their events
                if len(data):
                    events = pd.DataFrame({"user": data["user"], "first": data["event_ms"], "last": data["event_ms"], "n": 1})
                    sessions = join_sessions(events if sessions is None else pd.concat([sessions, events], ignore_index=True), gap)
        if sessions is None:
            return
        closed = sessions["last"] + gap <= state.getCurrentWatermarkMs()
        done, live = sessions[closed], sessions[~closed]
        if len(live):
            state.update(tuple(live[c].tolist() for c in names))
            state.setTimeoutTimestamp(int(live["last"].min()) + gap - 1)
        elif state.exists:
            state.remove()
        if len(done):
            end = done["last"] + gap
            yield pd.DataFrame({"user": done["user"], "first_ms": done["first"], "end_ms": end,
                                "duration_s": (end - done["first"]) // 1000, "events": done["n"]})

    return fn


USER_SESSIONS_STATE = "users array<string>, firsts array<long>, lasts array<long>, counts array<long>"
USER_SESSIONS_OUTPUT = "user string, first_ms long, end_ms long, duration_s long, events long"
