"""Per-key state machines for Structured Streaming (``applyInPandasWithState``).

Spark hands a key's rows of one micro-batch to the function in no particular
order, and files may bring later records first.  The state therefore keeps the
offsets of the events it rests on: an older event never undoes a newer one,
and a record read again after a restart changes nothing.
A key's rows of one micro-batch are bounded by the trigger's batch size
(``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``), never by its history.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Iterator
from itertools import repeat
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import LongType, StringType, StructField, StructType


class UserState:
    """A user's newest full event and newest validation, whatever the order in which events arrive.

    Created, updated and tombstone events hold the whole state, so the one
    with the greatest offset counts; a validation counts when it follows it.
    An event that is read again changes nothing.
    """

    def __init__(self, stored: tuple | None):
        self.base_offset, self.live, self.first, self.last, self.email, self.flag, self.validated_offset = stored or (-1, False, None, None, None, None, -1)

    def as_tuple(self) -> tuple:
        return (self.base_offset, self.live, self.first, self.last, self.email, self.flag, self.validated_offset)

    @property
    def validated(self) -> bool:
        return self.live and (bool(self.flag) or self.validated_offset > self.base_offset)

    def apply(self, offset: int, kind: str, person: str | None) -> None:
        if kind == "UserValidated":
            self.validated_offset = max(self.validated_offset, offset)
        elif offset > self.base_offset:
            self.base_offset, self.live = offset, kind != "Tombstone"
            self.first = self.last = self.email = self.flag = None
            if self.live:
                new = json.loads(person)
                self.first, self.last, self.email, self.flag = new.get("firstName"), new.get("lastName"), new.get("emailAddress"), bool(new.get("validated"))


REMINDER_EVENT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("event", StringType()),
    StructField("at_ms", LongType()),
    StructField("due_ms", LongType()),
    StructField("firstName", StringType()),
    StructField("lastName", StringType()),
    StructField("emailAddress", StringType()),
])


def reminder_timer(delay_ms: int):
    """A processing-time reminder: armed when a user becomes unvalidated, sent when the delay passes.

    Validation or deletion before the due time cancels it.  Further
    unvalidated updates neither reset nor repeat it, and a sent reminder is
    not repeated; only after a validation or deletion does a new unvalidated
    stretch arm a new one.

    Events come as columns offset, kind and, for created and updated users,
    person: their fields as JSON.
    """

    def step(key: tuple, batches: Iterator[dict[str, list]], state: GroupState | OneUser) -> Iterator[dict[str, tuple]]:
        now_ms = int(time.time() * 1000)
        if state.exists:
            stored = state.get
            user = UserState(stored[:-2])
            due_ms, armed = stored[-2], bool(stored[-1])
        else:
            user, due_ms, armed = UserState(None), None, False
        out = []

        def emit(event: str, at_ms: int) -> None:
            out.append((key[0], event, at_ms, due_ms, user.first, user.last, user.email))

        if state.hasTimedOut:
            if armed:
                emit("sent", now_ms)
            armed = False
        else:
            if armed and due_ms <= now_ms:
                # The reminder fell due while the job was down or busy; what came later cannot take it back.
                emit("sent", now_ms)
                armed = False
            events = [e for b in batches for e in zip(b["offset"], b["kind"], b["person"] if "person" in b else repeat(None))]
            for event in sorted(events, key=itemgetter(0)):
                user.apply(*event)
                pending = user.live and not user.validated
                if pending and due_ms is None:
                    due_ms, armed = now_ms + delay_ms, True
                    emit("armed", now_ms)
                elif not pending:
                    if armed:
                        emit("cancelled", now_ms)
                    armed, due_ms = False, None
        state.update(user.as_tuple() + (due_ms, armed))
        if armed:
            state.setTimeoutDuration(max(1, due_ms - now_ms))
        if out:
            yield dict(zip(REMINDER_EVENT_SCHEMA.fieldNames(), zip(*out)))

    return step


#: Groups that share the users of a stream.  Spark's cost for each group is that of some hundred users.
USER_GROUPS = 1 << 14
GROUP_STATE_SCHEMA = StructType([StructField("users", StringType())])


class OneUser:
    """One user's part of a group's state, for a step that reads and updates it."""

    def __init__(self, stored: list | None, timed_out: bool):
        self.exists, self.get, self.hasTimedOut = stored is not None, stored and tuple(stored), timed_out

    def update(self, new: tuple) -> None:
        self.get = new

    def setTimeoutDuration(self, ms: int) -> None:
        """The group's timer is set from the due times of all its users."""


def for_each_user(step):
    """Run ``step`` for each user of a group that has events or is due; the group's timer waits for the next one."""

    def run(group: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now_ms = int(time.time() * 1000)
        users = json.loads(state.get[0]) if state.exists else {}
        events = {}
        for pdf in [] if state.hasTimedOut else pdfs:
            for key, *event in zip(pdf["key"], pdf["offset"].tolist(), pdf["kind"], pdf["person"]):
                for values, value in zip(events.setdefault(key, {"offset": [], "kind": [], "person": []}).values(), event):
                    values.append(value)
        overdue = [key for key, (*_, due_ms, armed) in users.items() if armed and due_ms <= now_ms and key not in events]
        out = []
        for key in [*events, *overdue]:
            user = OneUser(users.get(key), key not in events)
            out += step((key,), iter([events[key]] if key in events else []), user)
            users[key] = user.get
        state.update((json.dumps(users),))
        waiting = [due_ms for *_, due_ms, armed in users.values() if armed]
        if waiting:
            state.setTimeoutDuration(max(1, min(waiting) - now_ms))
        if out:
            yield pd.DataFrame({name: [v for columns in out for v in columns[name]] for name in REMINDER_EVENT_SCHEMA.fieldNames()})

    return run

# These functions run in Python workers on the executors.  They depend only on
# pandas and PySpark, so ship them by value: executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
