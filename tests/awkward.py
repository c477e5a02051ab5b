"""Small random inputs with every defect the jobs must tolerate, at much higher rates than in real data.

All data is synthetic, including the corrupted bodies. Keys and timestamps have low cardinality to force
collisions. The feed is skewed by one hot key and one redelivered record. Each log is shuffled and
split into three files.
"""

import json
from random import Random

from tests.builders import (
    DAY,
    HOUR,
    InputFolder,
    at,
    envelope,
    rule_rows,
    put,
    record,
    removal,
    rule,
)

FILES_PER_LOG = 3

# Payload columns of each source table, with the primary key first.
COLUMNS = {
    "sku": (
        "id",
        "product_id",
        "brand_id",
        "category_id",
        "title",
        "price",
        "stock",
        "on_sale",
        "note",
    ),
    "product": ("id", "brand_id", "title"),
    "brand": ("id", "name"),
    "maker": ("id", "name"),
    "category": ("id", "name", "parent_id"),
    "member": ("id", "level", "area_id", "born"),
    "member_legacy": ("login", "level", "id"),
    "area": ("id", "name"),
    "label": (
        "id",
        "kind",
        "Kind",
        " padded",
        "a.b",
        "it's",
        "back`tick",
        "${x}",
        "_pk",
        "sink_table",
        "größe",
    ),
    "kiosk": ("id", "name"),
    "depot": ("id", "name"),
    "order_line": ("id", "sku_id", "member_id"),
    "order_head": ("id", "member_id", "status", "total"),
    " SKU": ("id", "title"),
    "": ("id",),
}

RULES = (
    rule("sku", "dim_sku", ",".join(COLUMNS["sku"][:-1]), "id", " SALT_BUCKETS = 4"),
    rule("brand", "dim_draft", "id"),
    rule("brand", "dim_brand", "id,name,,"),
    rule("maker", "Dim_Brand", "name,id,never_sent"),
    rule("product", "dim_product", "id,brand_id,title", extend=""),
    rule("category", "dim_category", "id,name,parent_id"),
    rule("member", "dim_member", "id,level,area_id,born"),
    rule("member_legacy", "dim_member", "login,level", "login"),
    rule("area", "dim_area", "id,name"),
    rule("label", "_labels", ",".join(COLUMNS["label"])),
    rule("kiosk", "dim_kiosk", "id,name"),
    rule("kiosk", "dim_kiosk", "id,,name"),
    rule("ghost", "dim_ghost", "id"),
    rule("unsafe", "dim;x\n", "id"),
    rule("twice", "dim_twice", "id,id"),
    rule("composite", "dim_composite", "a,b", "a,b"),
    rule("bare", "dim_bare", ",,"),
    rule("nowhere", None, None),
    rule(None, "dim_nameless", "id"),
)

TEXTS = (
    "a",
    "b",
    "",
    " ",
    'it\'s "so"',
    "two\nlines\\",
    "naïve 木 🙂",
    "null",
    '{"id":1}',
    "x" * 5000,
)
TYPED_STRINGS = (
    "12.50",
    "7",
    "7\n",
    "-0.5",
    "1.234",
    "007",
    "true",
    "TRUE",
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
)
OTHER_VALUES = (
    None,
    7,
    -3,
    2.5,
    9223372036854775807,
    True,
    False,
    [],
    {"k": [1, None, "é 🙂"]},
)
MALFORMED_BODIES = (
    None,
    "",
    " \t\n",
    "{",
    '{"table":"sku","data":{"id":1',
    "null",
    "7",
    '"sku"',
    "{}",
    "[]",
    "oops",
)
CHANGE_TYPES = (
    "insert",
    *["update"] * 4,
    "delete",
    "bootstrap-insert",
    "bootstrap-insert",
    "UPDATE",
    None,
)


def _random_second(random: Random) -> float:
    return random.randrange(16) * 6 * HOUR + random.choice((0, 0, 0, 0.0005, 61))


def _key(random: Random, max_key: int = 9) -> object:
    key = random.randint(1, max_key)
    return random.choice((key,) * 12 + (str(key),) * 3 + ("07", " 1", "", None))


def _random_value(random: Random, column: str) -> object:
    if column in ("id", "login") or column.endswith("_id"):
        return _key(random, 9 if column in ("id", "login") else 11)
    is_typed = column in ("price", "stock", "on_sale", "born")
    return random.choice((TYPED_STRINGS if is_typed else TEXTS) + OTHER_VALUES)


def _random_payload(random: Random, table: str, fill_rate: float) -> dict:
    return {
        column: _random_value(random, column)
        for column in COLUMNS[table]
        if random.random() < fill_rate
    }


def _random_change(
    random: Random, table: str, second: float, **overrides: object
) -> str:
    event_ts = int(at(second).timestamp()) - random.choice((0, 1, 60, 61, -5, 2 * DAY))
    return envelope(
        table,
        _random_payload(random, table, random.choice((1, 1, 0.6))) | overrides,
        (
            "insert"
            if table == "order_line" and random.random() < 0.7
            else random.choice(CHANGE_TYPES)
        ),
        database=random.choice(("shop",) * 5 + ("outlet", None)),
        ts=random.choice(
            (event_ts,) * 5 + (str(event_ts), event_ts * 1000, "2024-03-09", None)
        ),
        old=random.choice(
            (_random_payload(random, table, 0.4),) * 4 + (None, "none", [1])
        ),
    )


def _random_body(random: Random, second: float) -> str | None:
    table = random.choice((*COLUMNS, "sku", "category", "order_line", "order_line"))
    valid_body = _random_change(random, table, second)
    body_weights = {
        valid_body: 70,
        _random_change(random, "sku", second, id=1): 40,
        json.dumps(json.loads(valid_body), indent=1, sort_keys=True): 5,
        valid_body.replace('"table":"s', '"table":"\\u0073').replace(
            '"order_', '"order\\u005f'
        )
        + " ": 3,
        envelope(
            random.choice(("sku", table)),
            {},
            random.choice(("bootstrap-start", "bootstrap-complete")),
        ): 6,
        envelope(table, random.choice((None, "", 5, [], '{"id":1}'))): 4,
        envelope(random.choice((None, 5, True, ["sku"])), {"id": 1}): 2,
        valid_body.replace('"table"', '"Table"'): 1,
        f"[{valid_body}]": 1,
        valid_body[: random.randrange(len(valid_body))]: 3,
        random.choice(MALFORMED_BODIES): 6,
    }
    return random.choices(list(body_weights), list(body_weights.values()))[0]


def _generate_feed(random: Random) -> list[tuple]:
    rows = []
    for shard in range(3):
        # The offset range crosses a power-of-two boundary.
        for offset in random.sample(range(65536 - 170, 65536 + 170), 300):
            second = _random_second(random)
            body = (
                random.choice(rows)[-1]
                if rows and random.random() < 0.05
                else _random_body(random, second)
            )
            rows.append(
                record(
                    offset,
                    body,
                    second,
                    shard,
                    random.choice((None, "hot", "hot", f"key{offset}")),
                )
            )
    return (
        rows
        + [
            record(
                5,
                envelope("sku", {"id": 2, "title": "again", "price": "1"}),
                DAY,
                3,
                "hot",
            )
        ]
        * 400
    )


def _rule_changes(random: Random) -> list[tuple]:
    rows = [put(seq, 6 * HOUR, snapshot, op="r") for seq, snapshot in enumerate(RULES)]
    for seq in random.sample(range(100, 200), 30):
        second, before = _random_second(random) + 12 * HOUR, random.choice(RULES[:12])
        edits = (
            {"sink_columns": ",".join(COLUMNS[before["source_table"]])},
            {"sink_columns": "id,name,note", "sink_pk": random.choice((None, "name"))},
            {"sink_table": random.choice(("dim_moved", "dim_sku", "not usable"))},
            {"source_table": random.choice(("depot", "order_head", None))},
        )
        changes = (
            *(
                put(seq, second, before | edit, before, random.choice(("u", "D", None)))
                for edit in edits
            ),
            put(seq, second, before),
            removal(seq, second, random.choice((before["source_table"], "unknown"))),
            (seq, at(second), random.choice(MALFORMED_BODIES)),
        )
        rows.append(random.choice(changes))
    return [*rows, put(200, 2 * DAY, rule("sku", "dim_sku", ",".join(COLUMNS["sku"])))]


def _generate_stored_cells(random: Random) -> list[tuple]:
    columns_by_sink = {
        f"dim_{table}": COLUMNS[table]
        for table in ("sku", "brand", "category", "member", "product")
    }
    columns_by_sink["retired/table ${x}"] = ("id", "odd, name", "")
    return [
        (
            sink,
            str(pk),
            column,
            random.choice(("1", "2", "13", "14", "a", "12.50", "", None)),
            at(second),
        )
        for sink, columns in columns_by_sink.items()
        for pk in random.sample(range(1, 25), 16)
        for column in columns
        for second in [random.choice((-DAY, 0, 9 * DAY))]
        if random.random() < 0.8
    ]


def _generate_keyed_changelog(random: Random) -> list[tuple]:
    rows = []
    for topic in ("order_state", "order_payment", "cart_state", "odd/topic"):
        for offset in range(120):
            key_id = random.choice((1, random.randint(2, 30), random.randint(2, 30)))
            key = json.dumps(
                {"member_id": key_id, "sku_id": "7"}
                if topic == "cart_state"
                else {"order_id": key_id}
            )
            fields = {
                "status": random.choice(("new", "paid", "", None, 5)),
                "method": random.choice(("card", None)),
            }
            value = json.dumps(
                fields
                | {
                    name: random.choice((*TYPED_STRINGS, None, 3))
                    for name in ("amount", "qty")
                }
            )
            key = random.choice((key,) * 12 + (None, "", f"{key} "))
            value = random.choice(
                (value,) * 6 + (None, None, random.choice(MALFORMED_BODIES))
            )
            rows.append(
                (
                    topic,
                    random.randrange(2),
                    offset,
                    at(_random_second(random)),
                    key,
                    value,
                )
            )
    return rows


def _generate_offset_commits(random: Random) -> list[tuple]:
    consumers = [
        ("dim_loader", 0),
        ("dim_loader", 1),
        ("audit_tap", 0),
        ("audit_tap", 2),
        ("elsewhere", 9),
    ]
    return [
        (
            commit_id,
            *random.choice(consumers),
            random.randrange(65536 - 200, 65536 + 200),
            at(_random_second(random)),
        )
        for commit_id in range(80)
    ]


def _generate_parked_records(random: Random) -> list[tuple]:
    rows = []
    for record_id in range(300):
        second = _random_second(random) - 2 * DAY
        raw = None if (body := _random_body(random, second)) is None else body.encode()
        if raw:
            for original, replacement in (
                (
                    b":2.5",
                    random.choice((b":1.10", b":1e3", b":-0.0", b":" + b"9" * 25)),
                ),
                (b"[1,", b"[1.50E+2 ,"),
                (
                    b'"a"',
                    random.choice((b'"\xff"', b'"\xe6\x9c"', b'"\xf0\x9f\x99 \x80"')),
                ),
                (
                    b'"data":{"',
                    random.choice((b'"data":{"', b'"data":{"title":"first","')),
                ),
            ):
                raw = raw.replace(original, replacement)
        rows.append((record_id, at(second), raw))
    return rows


def write_edge_case_inputs(folder: InputFolder, seed: int) -> str:
    random = Random(seed)
    generators = {
        "change_feed": _generate_feed,
        "rule_changes": _rule_changes,
        "keyed_changelog": _generate_keyed_changelog,
    }
    for input_name, generate_rows in generators.items():
        rows = generate_rows(random)
        rows += random.choices(rows, k=len(rows) // 10)
        random.shuffle(rows)
        for file_index in range(FILES_PER_LOG):
            folder.add(input_name, rows[file_index::FILES_PER_LOG])
    catalog = {
        "dim_sku": ("id", "title", "legacy"),
        "dim_brand": ("id", "name"),
        "dim_unused": ("code",),
    }
    catalog_rows = [
        (sink, name, pos, pos == 1)
        for sink, names in catalog.items()
        for pos, name in enumerate(names, 1)
    ]
    folder.add("sink_catalog", catalog_rows)
    folder.add("route_rules", rule_rows(*RULES))
    folder.add("dim_store", _generate_stored_cells(random))
    folder.add("offset_commits", _generate_offset_commits(random))
    folder.add("parked_records", _generate_parked_records(random))
    return folder.path
