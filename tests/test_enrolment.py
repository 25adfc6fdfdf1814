"""Compare streaming enrolment with a sequential reference implementation on synthetic stage lists."""

import hashlib
import random
from collections import Counter

from seatwise.design import SEED
from seatwise.operators import ordering
from seatwise.operators.assignment import enrol_in_order
from seatwise.plans.trial import Trial
from seatwise.sources.outputs import OutputFolder
from seatwise.sources.tables import read_table
from seatwise.streaming import enrolment
from seatwise.streaming.enrolment import LiveEnrolment
from seatwise.streaming.feeds import backfill
from tests.support import (
    assert_same_rows,
    configured,
    make_dataframe,
    run_crosscheck_query,
    write_inputs,
)


def digest(*parts: object) -> str:
    return hashlib.md5(
        "|".join(str(part) for part in (SEED, *parts) if part is not None).encode()
    ).hexdigest()


def enrol_sequentially(
    existing_assignments: list[dict], stages_by_file: dict[int, list[tuple]]
) -> list[tuple]:
    assignments = {
        row["branch_code"]: (row["strata"], None, row["group"])
        for row in existing_assignments
    }
    for file_id in sorted(stages_by_file):
        stages = set(stages_by_file[file_id])
        code_counts = Counter(code for code, _ in stages)
        for code, stratum in sorted(
            stages, key=lambda stage: digest("unit", "phase2", stage[0])
        ):
            if code is not None and code_counts[code] == 1 and code not in assignments:
                assignments[code] = (stratum, file_id, None)
        for code, (stratum, source_file_id, group) in assignments.items():
            stratum_labels = [
                label
                for other_stratum, _, label in assignments.values()
                if other_stratum == stratum
            ]
            quota = (
                len(stratum_labels) + (digest("coin", "phase2", stratum) < "8")
            ) // 2
            assignments[code] = (
                stratum,
                source_file_id,
                group
                or (
                    "Treatment"
                    if stratum_labels.count("Treatment") < quota
                    else "Control"
                ),
            )
    return [("phase2", code, *entry) for code, entry in assignments.items()]


def test_enrols_in_file_id_order_regardless_of_arrival_order(spark, tmp_path):
    rng = random.Random(6)
    codes = [None, *map(str, range(70))]
    strata = ["A", "B", None]
    stages_by_file = {
        file_id: [(rng.choice(codes), rng.choice(strata)) for _ in range(9)]
        for file_id in range(12)
    }
    stages_by_file |= {12: stages_by_file[3], 13: []}
    roster = [
        {"branch_code": str(code), "strata": "A", "treat_route": "Yes"}
        for code in range(5)
    ]

    def make_stage_file(file_id: int) -> dict:
        records = "".join(
            f"{code or 'NA'},{stratum or ''}\n"
            for code, stratum in stages_by_file[file_id]
        )
        content = f"branch_code,strata\n{records}cut short\n"
        return {
            "file_id": file_id,
            "phase": "phase2",
            "file_path": "list",
            "content": content,
        }

    initial_ids = rng.sample(range(9), 9)
    for arrived_ids, n_batches in (
        (initial_ids, 2),
        ([*initial_ids, 13, 12, 11, 10, 9], 1),
    ):
        data_dir = write_inputs(
            tmp_path / "in",
            route_roster=roster,
            stage_files=map(make_stage_file, arrived_ids),
        )
        stream = LiveEnrolment(
            OutputFolder(spark, str(tmp_path / "out")), Trial(spark, data_dir)
        )
        existing_assignments = run_crosscheck_query(
            "assignment_auditable", data_dir
        ).to_pylist()
        expected = enrol_sequentially(
            existing_assignments,
            {file_id: stages_by_file[file_id] for file_id in arrived_ids},
        )
        assert_same_rows(backfill(stream, data_dir, n_batches), expected)
    reasons = {row.reason for row in stream.set_aside.read().collect()}
    assert reasons == {"no_key", "repeated_key", "too_few_fields"}


def test_run_lists_source_once_and_reads_queue_incrementally(
    spark, tmp_path, monkeypatch
):
    files = [
        {"file_id": n, "phase": "phase2", "content": f"branch_code,strata\n{n},A\n"}
        for n in range(4)
    ]
    data_dir = write_inputs(tmp_path / "in", stage_files=files)
    stream = LiveEnrolment(
        OutputFolder(spark, str(tmp_path / "out")), Trial(spark, data_dir)
    )
    source_reads = []
    queue_reads = []
    written_by = stream.queue.written_by
    monkeypatch.setattr(
        enrolment,
        "read_table",
        lambda *args: source_reads.append(args) or read_table(*args),
    )
    monkeypatch.setattr(
        stream.queue,
        "written_by",
        lambda *batches: queue_reads.append(batches) or written_by(*batches),
    )
    enrolled_counts = []
    for batch_id, file_id in enumerate([0, 2, 1, 3]):
        stream.absorb(
            read_table(spark, data_dir, "stage_files").filter(f"file_id = {file_id}"),
            batch_id,
        )
        enrolled_counts.append(stream.read().count())
    assert (
        enrolled_counts == [1, 1, 3, 4]
        and len(source_reads) == 1
        and queue_reads == [(1, 1), (2, 2), (2, 3), (4, 4)]
    )


def test_skewed_stage_list_is_ranked_in_slices(spark, monkeypatch):
    sizes = {0: 3, 1: 151, 2: 4}
    stages_by_file = {
        file_id: [(f"{file_id}/{n}", "A" if n else None) for n in range(size)]
        for file_id, size in sizes.items()
    }
    existing_assignments = [{"branch_code": "old", "strata": "A", "group": None}]
    expected = enrol_sequentially(existing_assignments, {-1: [], **stages_by_file})[1:]
    new_stages = make_dataframe(
        spark, [stage[:-1] for stage in expected], enrolment.LISTED_STAGE_SCHEMA
    )
    sliced_counts, slice_rows = [], ordering._sliced
    monkeypatch.setattr(
        ordering,
        "_sliced",
        lambda df, *args: sliced_counts.append(df.count()) or slice_rows(df, *args),
    )
    with configured(spark, {ordering.MAX_GROUP_ROWS_SETTING: 20}):
        prior_stratum_sizes = make_dataframe(
            spark, [("phase2", "A", 1)], enrolment.STRATUM_SIZE_SCHEMA
        )
        assert_same_rows(
            enrol_in_order(new_stages, prior_stratum_sizes, "file_id"), expected
        )
    assert sliced_counts == [150]
