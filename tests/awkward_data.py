"""Generators for small edge-case exports. All names and malformed values are synthetic.

IDs come from tiny ranges, so key collisions, corrections, season changes and deletions are common.
"""

import json
import random
from datetime import date
from pitlake.sources.feeds import Format

BATCHES = [date(2021, 3, 21), date(2021, 3, 28), date(2021, 4, 1), date(2021, 4, 5)]
TEXTS = ["Alba", "Alba", "alba ", " Ørn", "", "\\N"]
TEXTS += ['say "hi", ok', "two\nlines", "#1\\", "Straße"]
LAP_TEXTS = [
    "1:30.000",
    "1:30.000",
    "1:31.500",
    "0:00.000",
    "100:59.999",
    "1:60.000",
    "1:30.000\n",
]
POSITION_TEXTS = ["1", "007", "R", "R", "W", "-1", "1234567890", " 2", "٣", "4\n"]
CLOCK_TIMES = ["23:58:00", "23:58:00", "00:03:10", "11:58:00", "11:55:00"]
CLOCK_TIMES += ["25:00:00", "14:10", "", "\\N"]
CSV_VALUES = ["1", "2", "2", "2020", "2021", '"2"', "-3", "+4", "", '""', "\\N", " 5"]
CSV_VALUES += ["99999999999", "2021-02-28", "2021-02-30", "2021-2-3", '"a,""b"""', "é "]
JSON_VALUES = [
    1,
    1,
    2,
    2,
    -3,
    2**40,
    12.5,
    3.0,
    "7",
    "\\N",
    "é",
    "",
    "1990-01-02",
    None,
    True,
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.08 else self.choice(list(values))

    def name(self):
        forename = self.maybe(["Ann", "Ann", "ANN ", "Anne", "Åsa", ""])
        return self.maybe(
            [{"forename": forename, "surname": self.maybe(["Voß", "Vos", "Lind"])}]
        )

    def snapshots(self, key_column, ids, make_row):
        """Yield a full snapshot per batch, with rows occasionally changed or omitted."""
        current_rows = {key: make_row() for key in ids}
        for batch in BATCHES:
            for key in ids:
                if self.random() < 0.2:
                    current_rows[key] = make_row()
                if self.random() < 0.93:
                    yield {**current_rows[key], key_column: key, "file_date": batch}

    def facts(self, rows_per_batch, key_columns, make_row, batches=BATCHES):
        """Yield one distinct row per source key in each batch, sometimes with exact duplicates."""
        for batch in batches:
            rows = [make_row() for _ in range(rows_per_batch)]
            for row in {
                tuple(row[column] for column in key_columns): row for row in rows
            }.values():
                yield from [{**row, "file_date": batch}] * self.choice([1, 1, 1, 3])


def _generate_file_content(rng, feed):
    def make_record():
        values = {
            field: rng.choice([1, 2, rng.choice(JSON_VALUES)]) for field in feed.fields
        }
        values |= {
            "name": rng.choice([rng.name(), "Ann"]),
            "note": rng.choice([[1], None]),
        }
        return {field: value for field, value in values.items() if rng.random() < 0.95}

    if feed.format is Format.JSON_DOCUMENT:
        documents = [
            make_record(),
            [make_record() for _ in range(6)],
            [make_record()] * 2,
            [],
            [make_record(), 1],
            5,
        ]
        return json.dumps(rng.choice(documents), indent=1)
    if feed.format is Format.JSON_LINES:
        lines = [
            json.dumps(make_record(), ensure_ascii=rng.random() < 0.5) for _ in range(8)
        ]
        lines += ["", "[]", "null", f"{lines[0]} x", lines[1] * 2, f" {lines[2]} "]
    else:
        field_counts = [len(feed.fields) + delta for delta in [0] * 8 + [1, -1]]
        lines = [
            ",".join(rng.choices(CSV_VALUES, k=field_count))
            for field_count in field_counts
        ]
        lines += [
            "",
            ",".join(feed.fields),
            f'{lines[0]}"',
            f'1,"x"y{"," * (field_counts[0] - 2)}',
        ]
    rng.shuffle(lines)
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])
