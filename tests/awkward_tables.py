"""A small but complete set of input tables covering edge cases: ties, nulls, duplicates and malformed files.

All records, including the corrupt files and archives, are synthetic test data.
"""

import csv
import io
import random
import zipfile
from datetime import UTC, date, datetime, timedelta

from beatbook.schemas import (
    CRIME_TYPES,
    CRIMES,
    OUTCOMES,
    SEARCH_FLAGS,
    SEARCHES,
    Dataset,
)

MONTHS = [
    f"{year}-{month:02d}" for year in (2023, 2024, 2025) for month in range(1, 13)
][5:-3]
FORCES = ["North", "North", "North", "South", "south", "Île", "Rail "]
TYPES = [*CRIME_TYPES[:6], "burglary", "Drugs ", "\U0001f6b2", "\uff5e"]
OUTCOME_TYPES = [
    "Charge brought",
    "Charge brought",
    "Closed",
    "closed",
    "Not recorded",
    " ",
    None,
]
FLAGS = [
    "True",
    "False",
    "False",
    " TRUE ",
    "\tyes",
    "of",
    "ON",
    "n",
    "0",
    "1",
    "o",
    "2",
    " ",
    "NULL",
    "truest",
    None,
]
TEXTS = [
    "High St",
    "high st",
    "NULL",
    " ",
    'The "Old" Mill',
    "a,b",
    "one\ntwo",
    "one\r\ntwo",
    "C:\\",
    '"',
    None,
]
POINTS = [
    *[
        (f"{-0.012 + 0.004 * (step % 7):.6f}", f"{51.495 + 0.005 * (step // 7):.6f}")
        for step in range(21)
    ],
    *[
        ("-1.000050", "52.000050"),
        ("179.999000", "10.000000"),
        ("-179.999500", "10.000100"),
        ("0", "51.5"),
    ],
    *[
        ("20", "89.999"),
        ("-160", "89.998"),
        ("0", "0"),
        (None, None),
        (None, "51.5"),
        ("-0.005", None),
    ],
]
BAD_DATES = [
    "2024-02-30T10:00:00Z",
    "2024-03-01 10:00:00",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00",
    "soon",
    None,
]


def make_csv_text(
    dataset: Dataset, records: list[dict], columns=None, **csv_options
) -> str:
    """Serialize records as CSV. `columns` defaults to all of the dataset's columns, in order."""
    columns = list(columns or dataset.headers)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, **csv_options)
    writer.writerow([dataset.headers.get(name, name) for name in columns])
    writer.writerows([record.get(name) for name in columns] for record in records)
    return buffer.getvalue()


def make_zip_bytes(
    members: dict[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, list[dict]]:
    gen = _TestDataGenerator()
    crimes = [
        gen.stored(gen.crime(gen.pick(MONTHS[:7] + MONTHS[8:]))) for _ in range(2500)
    ]
    crimes += [
        gen.stored({**gen.crime("2025-02"), "lsoa_code": "nowhere", "longitude": None})
    ]
    crimes += [
        gen.stored({**gen.crime(MONTHS[7]), "falls_within": "Once", "crime_id": "only"})
    ]
    crimes += [
        gen.stored({**gen.crime(month), "falls_within": "Twice"})
        for month in MONTHS[-2:]
    ]
    crimes += [
        gen.stored({**gen.crime(month), "falls_within": "Flat", "crime_id": None})
        for month in MONTHS
    ]
    outcomes = [gen.stored(gen.outcome(gen.pick(MONTHS))) for _ in range(900)]
    searches = [gen.stored(gen.search(gen.pick(MONTHS[::3]))) for _ in range(900)]

    releases = {
        date(2025, 10, 1): {
            **gen.folder("2025-09"),
            **gen.folder("2025-10"),
            **gen.folder("2022-10"),
        },
        date(2025, 11, 1): {
            **gen.folder("2025-09"),
            **gen.folder("2022-11"),
            **gen.folder("2025-11", CRIMES, falls_within=None),
            **gen.folder("2025-08", CRIMES, crime_type=None),
            **gen.folder("2025-07", SEARCHES, latitude="north"),
            **gen.folder("2025-06", OUTCOMES, longitude="999.9999995", month=None),
            "2025-05/a-street.csv": make_csv_text(
                CRIMES, [gen.crime("2025-05")], list(CRIMES.headers)[:-1]
            ),
            "2025-05/a-stop-and-search.csv": "Date,Other\nlater,x\n,y\n",
            "2025-04/notes.txt": 'an "open quote',
            "2025-03/old/a-street.csv": make_csv_text(CRIMES, [gen.crime("2025-03")]),
            "2025-13/a-street.csv": make_csv_text(CRIMES, [gen.crime("2025-03")]),
            "2025-02-street.csv": make_csv_text(CRIMES, [gen.crime("2025-02")]),
        },
        date(2025, 12, 1): {
            **gen.folder("2025-09"),
            **gen.folder("2025-04"),
            "2025-10/a-STREET.csv": "x\ny",
        },
        date(2026, 1, 1): gen.folder("2025-12", CRIMES, longitude="1.2.3"),
    }
    release_months = [
        (2025, 9),
        (2025, 11),
        (2025, 10),
        (2025, 10),
        (2025, 11),
        (2025, 10),
        (2025, 8),
        (2025, 12),
    ]
    first_poll = datetime(2025, 12, 30, 1, tzinfo=UTC)
    polls = [
        {
            "poll_id": 10 * i,
            "polled_at": first_poll + timedelta(days=i),
            "release_date": date(*month, 1),
        }
        for i, month in enumerate(release_months)
    ]
    valid_zip = make_zip_bytes(
        {"2025-01/a.txt": "sound", "2025-01/b.txt": "sound too"}, zipfile.ZIP_STORED
    )
    archives = [
        (date(2025, 9, 1), b"never opened"),
        (date(2025, 10, 1), make_zip_bytes(releases[date(2025, 10, 1)])),
        (
            date(2025, 10, 1),
            make_zip_bytes(
                {"2024-01/": "", "../outside.txt": "x", "/root.txt": "y", "é.gz": "z"}
            ),
        ),
        (date(2025, 10, 1), make_zip_bytes({})),
        (date(2025, 11, 1), make_zip_bytes(releases[date(2025, 11, 1)])),
        (date(2025, 12, 1), make_zip_bytes(releases[date(2025, 12, 1)])),
        (date(2025, 12, 1), valid_zip.replace(b"sound too", b"sound two")),
        (date(2025, 12, 1), valid_zip[:-30]),
        (date(2025, 12, 1), b""),
    ]
    checklog_entries = [
        (7, 9, "success"),
        (3, 12, "success"),
        (9, 11, "failure"),
        (8, 10, "Success"),
    ]
    return {
        "raw_crimes": crimes + crimes[:40],
        "raw_outcomes": outcomes + outcomes[:40],
        "raw_stop_and_search": searches + searches[:40],
        "release_files": [
            {"release_date": release_date, "path": path, "content": content}
            for release_date, files in releases.items()
            for path, content in files.items()
        ],
        "release_polls": polls[::-1],
        "release_archives": [
            {
                "release_date": release_date,
                "fetched_at": first_poll + timedelta(days=i),
                "content": content,
            }
            for i, (release_date, content) in enumerate(archives)
        ],
        "checklog": [
            {
                "id": entry_id,
                "crime_last_updated": datetime(2025, month, 1, 1, tzinfo=UTC),
                "status": status,
            }
            for entry_id, month, status in checklog_entries
        ],
    }


class _TestDataGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.pick = self.random.choice

    def incident(self, month: str) -> dict:
        force = self.pick(FORCES)
        lsoa = (
            None
            if force == "Île"
            else self.pick(
                [None, "a0", *(f"A{int(self.random.random() ** 2 * 30)}",) * 8]
            )
        )
        longitude, latitude = self.pick(POINTS + POINTS[:9])
        if lsoa is None and longitude and self.pick([True, False]):
            longitude = f"{float(longitude) - 0.002:.6f}"
        return {
            "crime_id": self.pick(
                [
                    None,
                    None,
                    "NULL",
                    *(f"{self.pick('cccC')}{self.random.randrange(500)}",) * 9,
                ]
            ),
            "month": month,
            "reported_by": self.pick([force] * 9 + ["South"]),
            "falls_within": force,
            "longitude": longitude,
            "latitude": latitude,
            "location": self.pick(TEXTS),
            "lsoa_code": lsoa,
            "lsoa_name": self.pick([None, f"Old {lsoa}", f"New {lsoa}"]),
        }

    def crime(self, month: str) -> dict:
        details = {
            "crime_type": self.pick(TYPES),
            "last_outcome_category": self.pick(OUTCOME_TYPES),
        }
        return {**self.incident(month), **details, "context": self.pick(TEXTS)}

    def outcome(self, month: str) -> dict:
        return {**self.incident(month), "outcome_type": self.pick(OUTCOME_TYPES)}

    def search(self, month: str) -> dict:
        elapsed = timedelta(
            minutes=15 * self.random.randrange(60), seconds=self.pick([0, 0, 1])
        )
        local_time = datetime(2024, 6, 30, 18) + elapsed
        iso_timestamp = local_time.isoformat() + self.pick(
            ["Z", "+00:00", "+01:00", "-05:30"]
        )
        longitude, latitude = self.pick(POINTS[-9:])
        return {
            "month": month,
            "date": self.pick([iso_timestamp] * 20 + BAD_DATES),
            "longitude": longitude,
            "latitude": latitude,
            "legislation": self.pick(
                [
                    "Drugs Act",
                    "Drugs Act",
                    "Firearms Act",
                    "Not recorded",
                    None,
                    f"Act {month}",
                ]
            ),
            **{
                name: self.pick(TEXTS)
                for name in (
                    "type",
                    "gender",
                    "age_range",
                    "self_defined_ethnicity",
                    "outcome",
                )
            },
            **{name: self.pick(FLAGS) for name in SEARCH_FLAGS},
        }

    def stored(self, record: dict) -> dict:
        source_month = self.pick([record["month"]] * 9 + [MONTHS[-1]])
        ingested_at = datetime(2025, 10, self.pick([1, 2, 3]), 1, tzinfo=UTC)
        return {**record, "source_month": source_month, "ingested_at": ingested_at}

    def folder(
        self, month: str, corrupt_dataset: Dataset | None = None, /, **overrides
    ) -> dict[str, str]:
        """Generate a month's files in several CSV layouts, applying `overrides` to one record of `corrupt_dataset`."""
        files = {
            f"{month}/empty-outcomes.csv": "",
            f"{month}/header-only-street.csv": "Crime ID,Month\r\n",
        }
        for dataset, make_record in (
            (CRIMES, self.crime),
            (OUTCOMES, self.outcome),
            (SEARCHES, self.search),
        ):
            records = [
                make_record(self.pick([month] * 5 + ["2024-02"])) for _ in range(120)
            ]
            records[1]["longitude"], records[2]["longitude"] = "-1.0000005", "1.0000004"
            if dataset is corrupt_dataset:
                records[0].update(overrides)
            columns = self.random.sample(
                [*dataset.headers, "Local ref"], len(dataset.headers) + 1
            )
            ragged = f'c1,{month},North,North,,,,,,Drugs\n\nc1,{month},North,North,1,2,,,,Drugs,,,,,,surplus,"more"'
            path = f"{month}/{{}}-{dataset.file_marker}.csv"
            files[path.format("plain")] = make_csv_text(
                dataset, records[:40] + records[:3]
            )
            files[path.format("outcomes")] = make_csv_text(
                dataset, records[40:80], columns, quoting=csv.QUOTE_ALL
            )
            files[path.format("ragged") + ".bak"] = (
                make_csv_text(dataset, records[80:], lineterminator="\n") + ragged
            )
        return files
