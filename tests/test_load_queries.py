"""Test the load and revision queries against a row-by-row reference loader."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, time

from beatbook.queries import cases, loading, streams
from beatbook.schemas import CRIMES
from tests.plain_loader import (
    RAW_DATASETS,
    ReleaseFile,
    ReferenceWarehouse,
    parse_month_folders,
    read_rows,
    read_releases,
    unzip,
    get_reload_months,
)
from tests.support import assert_rows_equal, to_dicts


def iter_valid_crime_folders(reference):
    for release_date, files in reference.releases.items():
        for month, rows in parse_month_folders(files, [CRIMES]).items():
            if rows:
                yield release_date, month, rows[CRIMES]


def get_min_values_by_crime_id(rows):
    entries = [
        (row["crime_id"], row["crime_type"], row["last_outcome_category"])
        for row in rows
        if row["crime_id"]
    ]
    entries.sort(key=lambda entry: (entry[1], entry[2] is None, entry[2]), reverse=True)
    return {crime_id: (crime_type, status) for crime_id, crime_type, status in entries}


def classify_change(old, new):
    if old[0] is None or new[0] is None:
        return "added" if old[0] is None else "withdrawn"
    return "reclassified" if old[0] != new[0] else "status_changed"


def test_ingest_release(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    statuses = reference.load_next()
    expected = [
        (month, statuses.get(month, "untouched"), *reference.counts(month))
        for month in reference.months() | set(statuses)
    ]
    assert_rows_equal(result_of(loading.ingest_release), expected)


def test_load_valid_months(spark, awkward_dir):
    result_df = loading.load_valid_months(spark, awkward_dir).selectExpr(
        "source_month", "status", "isnotnull(error)"
    )
    statuses = ReferenceWarehouse(awkward_dir).load_next()
    assert_rows_equal(
        result_df,
        [(month, status, status == "failed") for month, status in statuses.items()],
    )


def test_resume_interrupted_load(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    reference.load_next()
    expected = [
        (*key, row_count, row_count) for key, row_count in reference.sizes().items()
    ]
    assert_rows_equal(result_of(loading.resume_interrupted_load), expected)


def test_monthly_refresh(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    reference.load_next()
    counts = defaultdict(Counter)
    for row in (row for rows in reference.rows[CRIMES].values() for row in rows):
        counts[row["lsoa_code"]][tuple(map(int, row["month"].split("-")))] += (
            row["crime_id"] is not None
        )
    latest_year = max(
        (year for monthly_counts in counts.values() for year, _ in monthly_counts),
        default=0,
    )
    expected = []
    for lsoa_code, monthly_counts in counts.items():
        active_months = [month for year, month in monthly_counts if year == latest_year]
        current_total = sum(
            monthly_counts[latest_year, month] for month in active_months
        )
        prior_counts = [
            monthly_counts[latest_year - 1, month]
            for month in active_months
            if (latest_year - 1, month) in monthly_counts
        ]
        if lsoa_code and active_months:
            expected.append(
                (
                    lsoa_code,
                    current_total,
                    *(
                        (sum(prior_counts), current_total - sum(prior_counts))
                        if prior_counts
                        else (None, None)
                    ),
                )
            )
    assert_rows_equal(result_of(loading.monthly_refresh), expected)


def test_publish_month_atomically(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    before = Counter(reference.sizes())
    valid_folders = [
        (release_date, month)
        for release_date, files in reference.releases.items()
        for month, rows in parse_month_folders(files).items()
        if rows
    ]
    release_date, month = max(
        valid_folders,
        key=lambda folder: (folder[1] in reference.rows[CRIMES], folder),
        default=(None, None),
    )
    reference.apply(reference.releases.get(release_date, []), months={month})
    after = Counter(reference.sizes())
    expected = [
        (*key, key[1] == month, before[key], before[key], after[key])
        for key in before | after
    ]
    assert_rows_equal(result_of(loading.publish_month_atomically), expected)


def test_ingest_zipped_releases(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    archives = read_rows(data_dir, "release_archives")
    expected = []
    for release_date in sorted({archive["release_date"] for archive in archives}):
        release_archives = [
            archive for archive in archives if archive["release_date"] == release_date
        ]
        extracted = [unzip(archive["content"]) for archive in release_archives]
        status_counts = Counter()
        if release_date == reference.last_loaded or None in extracted:
            status = "skipped" if release_date == reference.last_loaded else "corrupt"
        else:
            files = [
                ReleaseFile(0, release_date, path, content.decode())
                for members in extracted
                for path, content in members.items()
            ]
            status_counts.update(
                reference.load(
                    release_date,
                    max(archive["fetched_at"] for archive in release_archives),
                    files,
                ).values()
            )
            status = "failure" if status_counts["failed"] else "success"
        row_counts = [
            sum(map(len, reference.rows[dataset].values())) for dataset in RAW_DATASETS
        ]
        expected.append(
            (
                release_date,
                status,
                status_counts["loaded"],
                status_counts["failed"],
                *row_counts,
            )
        )
    assert_rows_equal(result_of(loading.ingest_zipped_releases), expected)


def test_backfill_empty_warehouse(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir, empty=True)
    release_by_month = {}
    for release_date, files in reference.releases.items():
        for month, status in reference.apply(
            files,
            months=get_reload_months(
                max(poll["polled_at"] for poll in reference.polls)
            ),
        ).items():
            release_by_month[month] = (
                release_date if status == "loaded" else release_by_month.get(month)
            )
    expected = [
        (month, release_date, *reference.counts(month))
        for month, release_date in release_by_month.items()
    ]
    assert_rows_equal(result_of(loading.backfill_empty_warehouse), expected)


def test_incremental_refresh(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    last_poll_by_month = {}
    for poll in reference.polls:
        statuses = reference.load(poll["release_date"], poll["polled_at"]) or {}
        last_poll_by_month.update(
            {
                month: poll["poll_id"]
                for month in statuses
                if statuses[month] == "loaded"
            }
        )
    expected = [
        (month, last_poll_by_month.get(month), *reference.counts(month))
        for month in reference.months()
    ]
    assert_rows_equal(result_of(streams.incremental_refresh), expected)


def test_replace_months(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    for files in reference.releases.values():
        reference.apply(files, [CRIMES])
    expected = [
        (
            row.get("id"),
            *(row[name] for name in CRIMES.columns),
            row.get("ingested_at"),
            month,
        )
        for month, rows in reference.rows[CRIMES].items()
        for row in rows
    ]
    actual = to_dicts(result_of(loading.replace_months))
    assert all(
        row["old_id"] in (None, row["id"]) and row["ingested_at"] for row in actual
    )
    assert len({row.pop("id") for row in actual} - {None}) == len(actual)
    assert_rows_equal(
        [
            row if row["old_id"] is not None else {**row, "ingested_at": None}
            for row in actual
        ],
        expected,
    )


def test_append_load_log(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    last_id = max((row["id"] for row in read_rows(data_dir, "checklog")), default=0)
    for release_date, files in reference.releases.items():
        for polled_at in [
            poll["polled_at"]
            for poll in reference.polls
            if poll["release_date"] == release_date
        ][:1]:
            failed_months = [
                month
                for month, rows in parse_month_folders(
                    files, months=get_reload_months(polled_at)
                ).items()
                if not rows
            ]
            failed_months_text = "; ".join(sorted(failed_months, reverse=True)) or None
            status = "failure" if failed_months else "success"
            last_id += 1
            expected.append(
                (
                    last_id,
                    datetime.combine(release_date, time(), UTC),
                    status,
                    failed_months_text,
                    failed_months_text,
                    polled_at,
                )
            )
    appended_rows = to_dicts(result_of(loading.append_load_log))
    for row in appended_rows:
        row["error_message"] = row["error_message"] and "; ".join(
            part[:7] for part in row["error_message"].split("; ")
        )
    assert_rows_equal(appended_rows, expected)


def test_recover_failed_writes(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    first_poll_times = {
        poll["release_date"]: poll["polled_at"] for poll in reversed(reference.polls)
    }
    for release_date in sorted(set(first_poll_times) & set(reference.releases)):
        attempted_months = set(
            parse_month_folders(
                reference.releases[release_date],
                months=get_reload_months(first_poll_times[release_date]),
            )
        )
        for attempt, writable_months in enumerate(
            [
                {month for month in attempted_months if int(month[-2:]) % 2},
                attempted_months,
            ],
            1,
        ):
            statuses = reference.apply(
                reference.releases[release_date], months=writable_months
            )
            failed_months_text = "; ".join(
                sorted(
                    (
                        month
                        for month in attempted_months
                        if statuses.get(month) != "loaded"
                    ),
                    reverse=True,
                )
            )
            row_counts = [
                sum(map(len, reference.rows[dataset].values()))
                for dataset in RAW_DATASETS
            ]
            expected.append(
                (
                    release_date,
                    attempt,
                    "failure" if failed_months_text else "success",
                    failed_months_text or None,
                    *row_counts,
                )
            )
    assert_rows_equal(result_of(loading.recover_failed_writes), expected)


def test_row_id_ledger(data_dir, result_of):
    ledger = {
        (row["release_date"], row["table_name"]): row
        for row in to_dicts(result_of(loading.row_id_ledger))
    }
    max_ids = {
        dataset: max(
            (row["id"] for row in read_rows(data_dir, dataset.table)), default=0
        )
        for dataset in RAW_DATASETS
    }
    for release_date, files in read_releases(data_dir).items():
        valid_folders = list(filter(None, parse_month_folders(files).values()))
        for dataset in RAW_DATASETS:
            row = ledger.pop((release_date, dataset.table))
            assert (
                row["inserted"]
                == row["fresh_ids"]
                == sum(len(rows[dataset]) for rows in valid_folders)
            )
            assert (
                row["first_id"] > max_ids[dataset]
                if row["inserted"]
                else row["first_id"] is None
            )
            max_ids[dataset] = row["last_id"] or max_ids[dataset]
    assert not ledger


def test_stream_landed_files(data_dir, result_of):
    error_flags = defaultdict(list)
    for file in (
        file
        for files in read_releases(data_dir).values()
        for file in files
        if file.dataset
    ):
        error_flags[file.release_date, file.folder, file.dataset.name].append(
            [bool(error) for _, error in file.checked()]
        )
    expected = [
        (*key, len(files), sum(map(len, files)), sum(map(sum, files)))
        for key, files in error_flags.items()
    ]
    assert_rows_equal(result_of(streams.stream_landed_files), expected)


def test_release_revisions(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    expected = []
    for release_date, month, rows in iter_valid_crime_folders(reference):
        if month not in reference.rows[CRIMES]:
            continue
        existing = get_min_values_by_crime_id(reference.rows[CRIMES][month])
        incoming = get_min_values_by_crime_id(rows)
        for crime_id in existing | incoming:
            old = existing.get(crime_id, (None, None))
            new = incoming.get(crime_id, (None, None))
            if old != new:
                expected.append(
                    (
                        release_date,
                        month,
                        crime_id,
                        classify_change(old, new),
                        old[0],
                        new[0],
                        old[1],
                        new[1],
                    )
                )
    assert_rows_equal(result_of(cases.release_revisions), expected)


def test_crime_type_history(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    versions = defaultdict(lambda: defaultdict(list))
    initial_snapshots = [
        (None, month, rows) for month, rows in reference.rows[CRIMES].items()
    ]
    for release_date, month, rows in [
        *initial_snapshots,
        *iter_valid_crime_folders(reference),
    ]:
        crime_types = {
            crime_id: entry[0]
            for crime_id, entry in get_min_values_by_crime_id(rows).items()
        }
        for crime_id in {*crime_types, *versions[month]}:
            history = versions[month][crime_id]
            if (
                history
                and history[-1]["to"] is None
                and history[-1]["type"] != crime_types.get(crime_id)
            ):
                history[-1]["to"] = release_date
            if crime_id in crime_types and (not history or history[-1]["to"]):
                history.append(
                    {"type": crime_types[crime_id], "from": release_date, "to": None}
                )
    expected = [
        (month, crime_id, version_number, *version.values())
        for month, crimes in versions.items()
        for crime_id, history in crimes.items()
        for version_number, version in enumerate(history, start=1)
    ]
    assert_rows_equal(result_of(cases.crime_type_history), expected)


def test_refresh_changed_months(data_dir, result_of):
    reference = ReferenceWarehouse(data_dir)
    affected_months = set()
    counts = Counter()
    for _, month, rows in iter_valid_crime_folders(reference):
        affected_months.update(
            row["month"] for row in reference.rows[CRIMES][month] + rows
        )
        reference.rows[CRIMES][month] = rows
    for row in (row for rows in reference.rows[CRIMES].values() for row in rows):
        counts[row["month"], row["falls_within"], row["crime_type"]] += (
            row["crime_id"] is not None
        )
    expected = [
        (
            date.fromisoformat(f"{month}-01"),
            force,
            crime_type,
            count,
            month in affected_months,
        )
        for (month, force, crime_type), count in counts.items()
    ]
    assert_rows_equal(result_of(cases.refresh_changed_months), expected)
