"""The rules applied one record at a time in plain Python: slow, obvious, and what the jobs must equal."""

import csv
import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import attrgetter

from ledgerlens.schemas import ID, PRICE, QUANTITY, SHOP_ENTITIES, TEXT, TIME


class Roster:
    """``rows`` maps entity and id to (group_id, name, c_val)."""

    def __init__(self, rows, audit=()):
        self.rows = {
            (row.entity, row.row_id): (row.group_id, row.name, row.c_val)
            for row in rows
        }
        self.audit = sorted(tuple(vars(record).values()) for record in audit)
        self.failed = []

    def apply(self, changes, reserved_ids=()):
        ids = [
            *self.rows,
            *reserved_ids,
            *((change.entity, change.row_id) for change in changes),
        ]
        last_id = {
            kind: max(
                (
                    row_id
                    for entity, row_id in ids
                    if entity == kind and row_id is not None
                ),
                default=0,
            )
            for kind in ("GROUP", "STUDENT")
        }
        for change in sorted(changes, key=attrgetter("seq")):
            if change.entity not in last_id or change.op not in (
                "INSERT",
                "UPDATE",
                "DELETE",
            ):
                continue
            row_id, self._written = change.row_id, {}
            if change.op == "INSERT" and row_id is None:
                row_id = last_id[change.entity] = last_id[change.entity] + 1
            self._run(change, (change.entity, row_id))
            for _, record in sorted(self._written.items()):
                self.audit.append((self.audit[-1][0] + 1 if self.audit else 1, *record))
        return self

    def _run(self, change, key):
        old = self.rows.get(key)
        if (old is None) != (change.op == "INSERT"):
            self.failed.append((change.seq, -20004 if old else None))
        elif change.entity == "STUDENT":
            new = (
                None if change.op == "DELETE" else (change.group_id, change.name, None)
            )
            self._write(change, key, new)
            left, entered = old and old[0], new and new[0]
            if left != entered:
                self._count(change, left, lambda value: max(value - 1, 0))
                self._count(change, entered, lambda value: value + 1)
        elif change.op == "DELETE":
            self._write(change, key, None)
            members = [
                other
                for other, row in self.rows.items()
                if other[0] == "STUDENT" and row[0] == key[1]
            ]
            for member in sorted(members):
                self._write(change, member, None)
        elif change.name is not None and any(
            other[0] == "GROUP" and other != key and row[1] == change.name
            for other, row in self.rows.items()
        ):
            self.failed.append((change.seq, -20005))
        else:
            self._write(
                change, key, (None, change.name, old[2] if old else change.c_val)
            )

    def _count(self, change, group_id, step):
        if group := self.rows.get(("GROUP", group_id)):
            self._write(
                change, ("GROUP", group_id), (None, group[1], step(group[2] or 0))
            )

    def _write(self, change, key, new):
        old = self.rows.pop(key, None)
        if new:
            self.rows[key] = new
        operation = "UPDATE" if old and new else "DELETE" if old else "INSERT"
        images = [
            value
            for image in (old, new)
            for value in ((key[1], *image) if image else [None] * 4)
        ]
        self._written[key[0] == "GROUP", key[1]] = (
            key[0],
            operation,
            change.changed_at,
            change.db_user,
            *images,
        )


def replay_stock_ledger(commands):
    """The rows of the final inventory, and the ids of the failed purchases."""
    stock = defaultdict(Counter)
    sold = Counter()
    failed = []
    for command in sorted(
        {c.op_id: c for c in commands}.values(), key=attrgetter("requested_at", "op_id")
    ):
        shelves = stock[command.product_id]
        if command.op == "SET" and None not in (command.warehouse, command.quantity):
            shelves[command.warehouse] = command.quantity
        elif command.op == "TRANSFER" and None not in (
            command.warehouse,
            command.to_warehouse,
            command.quantity,
        ):
            shelves[command.warehouse] -= command.quantity
            shelves[command.to_warehouse] += command.quantity
        elif command.op == "BUY":
            warehouse = min(
                (name for name, quantity in shelves.items() if quantity > 0),
                default=None,
            )
            if warehouse is None:
                failed.append(command.op_id)
            else:
                shelves[warehouse] -= 1
                sold[command.product_id, warehouse] += 1
    rows = [
        (product, name, left, sold[product, name])
        for product in stock
        for name, left in stock[product].items()
    ]
    return rows, failed


def compute_daily_closes(commands):
    """A row for each product, warehouse and day on which a command touched that balance."""
    stock, days = defaultdict(Counter), {}
    for command in sorted(
        {c.op_id: c for c in commands}.values(), key=attrgetter("requested_at", "op_id")
    ):
        shelves, changes = stock[command.product_id], []
        if command.op == "SET" and None not in (command.warehouse, command.quantity):
            changes = [
                (command.warehouse, command.quantity - shelves[command.warehouse])
            ]
        elif command.op == "TRANSFER" and None not in (
            command.warehouse,
            command.to_warehouse,
            command.quantity,
        ):
            changes = [
                (command.warehouse, -command.quantity),
                (command.to_warehouse, command.quantity),
            ]
        elif command.op == "BUY":
            changes = [(name, -1) for name in sorted(+shelves)[:1]]
        for name, change in changes:
            day = days.setdefault(
                (command.product_id, name, command.requested_at.date()),
                [shelves[name], None, 0],
            )
            shelves[name] += change
            day[1:] = shelves[name], day[2] + (command.op == "BUY")
    return [(*key, *day) for key, day in days.items()]


def shortest_paths(edges, start):
    """For each node that ``start`` reaches, itself included if it is on a cycle, the first shortest path."""
    best, paths, parents = {}, [[start]], defaultdict(list)
    for child, parent in edges:
        parents[child].append(parent)
    while paths:
        longer = sorted(
            path + [parent] for path in paths for parent in parents[path[-1]]
        )
        paths = [path for path in longer if best.setdefault(path[-1], path) is path]
    return best


def parse_csv_records(lines):
    """(record_no, source, text, line count, damaged), by reading each source from the top."""
    field = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
    open_field = r'"(?:[^"]|"")*+'
    for entity in SHOP_ENTITIES:
        own = sorted(
            (line.line_no, line.line_text)
            for line in lines
            if line.source_name == entity.name
        )
        texts = [text.removesuffix("\r") for _, text in own]
        first = 0
        while first < len(own):
            stop = first + 1
            while stop < len(own) and re.fullmatch(
                f"(?:{field},)*{open_field}", "\n".join(texts[first:stop])
            ):
                stop += 1
            damaged = not re.fullmatch(
                ",".join([field] * len(entity.fields)), "\n".join(texts[first:stop])
            )
            stop = first + 1 if damaged else stop
            if texts[first]:
                yield own[first][0], entity.name, "\n".join(
                    texts[first:stop]
                ), stop - first, damaged
            first = stop


def load_csv_records(records, relational):
    """Each record's (record_no, source, key, verdict), and the loaded rows of each source by key."""
    verdicts, loaded = [], defaultdict(dict)
    for entity in SHOP_ENTITIES:
        own = sorted(
            (record for record in records if record.source_name == entity.name),
            key=attrgetter("record_no"),
        )
        for record in own[1:]:
            key, verdict = _load_record(record.record_text, entity, loaded, relational)
            verdicts.append((record.record_no, entity.name, key, verdict))
    return verdicts, loaded


def _load_record(text, entity, loaded, relational):
    field = r'("([^"]|"")*"|[^",\r\n]*)'
    if not re.fullmatch(",".join([field] * len(entity.fields)), text):
        return None, "malformed"
    try:
        row = [
            _parse_value(cell, field.type, relational)
            for cell, field in zip(next(csv.reader([text])), entity.fields)
        ]
    except ValueError:
        return None, "bad_value"
    if row[0] is None:
        return None, "bad_value"
    if row[0] in loaded[entity.name]:
        return row[0], "duplicate_key"
    for value, field in zip(row, entity.fields):
        if (
            relational
            and field.parent
            and value is not None
            and value not in loaded[field.parent]
        ):
            return row[0], "missing_parent"
    loaded[entity.name][row[0]] = row
    return row[0], "loaded"


def _parse_value(text, kind, relational):
    if kind == TEXT or (kind == TIME and not relational):
        return text
    if text == "":
        return None
    if (
        kind == TIME
        and str(time := datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text
    ):
        return time
    if kind == PRICE and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        if not relational:
            return Decimal(text)
        if abs(price := Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)) < 10**8:
            return price
    if kind in (ID, QUANTITY) and re.fullmatch(r"[+-]?[0-9]+", text):
        bound = 2**31 if kind == QUANTITY and relational else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    raise ValueError(text)


def route_task(message):
    """(route, id, type, to, subject, body, level, message)"""

    def texts(members, *names):
        values = [members.get(name) for name in names]
        return (
            [value or "" for value in values]
            if all(isinstance(value, str | None) for value in values)
            else None
        )

    try:
        task = json.loads(message, parse_constant=int)
    except ValueError:
        task = None
    head = isinstance(task, dict) and texts(task, "id", "type")
    if not head:
        return "malformed", *[None] * 7
    if head[1] not in ("email", "log"):
        return "unknown_type", *head, *[None] * 5
    payload = task.get("payload", "absent")
    if isinstance(payload, dict | None):
        if head[1] == "email" and (
            email := texts(payload or {}, "to", "subject", "body")
        ):
            return "email", *head, *email, None, None
        if head[1] == "log" and (log := texts(payload or {}, "level", "message")):
            return "log", *head, None, None, None, *log
    return "invalid_payload", *head, *[None] * 5
