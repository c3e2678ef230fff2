"""Synthetic test data. No row describes a real person, and many are intentionally invalid."""

import math
import random
from datetime import date, datetime, timedelta

START = datetime(2025, 1, 1)

DEFAULT_ATTRIBUTES = {
    "age": 40,
    "income": 60_000,
    "loan_amount": 20_000,
    "credit_utilization": 0.4,
    "repayment_history": 6,
    "num_existing_loans": 1,
    "employment_type": "Salaried",
    "age_group": "Middle",
}

# The last two sort one way by code point and the other way by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " Salaried",
    "salaried ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
]
EDGE_CASE_TEXTS += [
    "(missing)",
    "null",
    "#1",
    "it's",
    "Salarié",
    "Salarié",
    "x" * 1200,
    "～",
    "\U0001f600",
]

EDGE_CASE_VALUES = {
    "age": [None, 0, 20, 21, 29, 30, 49, 50, 64, 65, 120],
    "income": [None, -1, 0, 14_999, 15_000, 149_999, 150_000, 1_200_000],
    "loan_amount": [None, None, 0, 250_000],
    "credit_utilization": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        0.05,
        0.95,
        0.125,
        0.375,
        0.545,
        1.5,
    ],
    "repayment_history": [None, -1, 10],
    "num_existing_loans": [None, 14],
    "employment_type": [None, *EDGE_CASE_TEXTS],
    "age_group": [None, "middle", "Senior ", ""],
}

INVALID_PROBABILITIES = [None, math.nan, -1.0, math.inf]

VALID_LINE = "1,40,60000,20000,0.4,6,1,Salaried,Middle,1"
EDGE_CASE_FIELDS = [
    "",
    '""',
    '"7"',
    "+7",
    "-7",
    "007",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    "7.",
    ".7",
    "1e3",
    "1E-3",
]
EDGE_CASE_FIELDS += ["1e", "1d", "0x7"]
EDGE_CASE_FIELDS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "٧",
    "-",
]
EDGE_CASE_FIELDS += [
    "NaN",
    "nan",
    "Inf",
    "-Inf",
    "+Inf",
    "Infinity",
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"a"b',
    '"a',
    "a\\",
]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    ",,,,,,,,,",
    VALID_LINE + ",",
    VALID_LINE[:20],
    VALID_LINE.replace(",", ";"),
    VALID_LINE + "\n",
]
EDGE_CASE_LINES += [
    VALID_LINE.replace("Salaried", '"' + 'a"",' * 20_000 + '"'),
    '"a",' * 20_000,
]


def make_application(application_id, revision=1, day=0, **overrides):
    """Build an application revision from default values and optional overrides."""
    timestamp = START + timedelta(days=day)
    row = {"application_id": application_id, "revision": revision, "branch_id": 1}
    return (
        row
        | {"submitted_at": timestamp, "received_at": timestamp}
        | DEFAULT_ATTRIBUTES
        | overrides
    )


def outcome(outcome_id, application_id, label, day=100):
    """Build a loan outcome record."""
    reported_at = START + timedelta(days=day)
    return {
        "outcome_id": outcome_id,
        "application_id": application_id,
        "reported_at": reported_at,
        "label": label,
    }


def make_saved_model(model_id, day=0, **overrides):
    """Build a saved model record from realistic defaults and optional overrides."""
    return {
        "model_id": model_id,
        "live_from": START + timedelta(days=day),
        "threshold": 0.5,
        "intercept": -2.0,
        "weights": [0.1, 1.0, -0.3, -0.5, 1.2, -0.5, -0.4, -0.1],
        "deviations": [11.0, 26_000.0, 15_000.0, 0.2, 2.5, 1.3, 0.8, 0.8],
        "employment_levels": ["Salaried", "Self-Employed", "Unemployed", "", "it's"],
        "age_group_levels": ["Middle", "Senior", "Young"],
    } | overrides


def generate_attributes(rng, dirt=0.06):
    """Generate random applicant attributes, replacing each with an edge case with probability ``dirt``."""
    row = {
        "age": rng.randint(21, 64),
        "income": rng.randrange(15_000, 150_000, 5_000),
        "loan_amount": rng.choice([10_000, 10_000, rng.randrange(5_000, 80_000)]),
        "credit_utilization": rng.randint(5, 95) / 100,
        "repayment_history": rng.randint(0, 9),
        "num_existing_loans": rng.randint(0, 5),
        "employment_type": rng.choice(
            ["Salaried", "Salaried", "Self-Employed", "Unemployed"]
        ),
        "age_group": rng.choice(["Young", "Middle", "Senior"]),
    }
    return {
        name: rng.choice(EDGE_CASE_VALUES[name]) if rng.random() < dirt else value
        for name, value in row.items()
    }


def generate_label(rng, row, dirt=0.06):
    """Generate a label that tends to be good for high incomes and clean repayment histories."""
    if rng.random() < dirt:
        return rng.choice([None, -1, 2])
    latent_score = (
        min(row["income"] or 0, 150_000) / 30_000
        + (row["repayment_history"] or 0) * 0.4
    )
    return int(latent_score + rng.gauss(0, 1.5) > 4.3)


def edge_case_tables():
    """Generate edge-case rows for all seven tables, satisfying only the tables' guaranteed constraints."""
    rng = random.Random(7)

    def generate_branch_id():
        return rng.choice([1, 1, 1, 1, 2, 2, 3, 0, None, rng.randint(4, 40)])

    profiles = [
        {
            "profile_id": key,
            "branch_id": generate_branch_id(),
            "score_offset": rng.choice([None, math.nan, 0.0, 0.25, -0.5, 0.1]),
        }
        | (DEFAULT_ATTRIBUTES if key % 3 == 0 else generate_attributes(rng))
        for key in range(400)
    ]
    applicants = []
    for key in range(-5, 1200):
        row = generate_attributes(rng)
        applied_on = (
            None
            if rng.random() < 0.03
            else date(2023, 6, 1) + timedelta(days=rng.randrange(560))
        )
        row |= {
            "applicant_id": key,
            "branch_id": generate_branch_id(),
            "applied_on": applied_on,
        }
        applicants.append(row | {"label": generate_label(rng, row)})
    applications, outcomes = _edge_case_feed(rng, generate_branch_id)
    return {
        "credit_profiles": profiles,
        "applicants": applicants,
        "applicant_lines": _edge_case_lines(),
        "applications": applications,
        "loan_outcomes": outcomes,
        "score_log": _edge_case_scores(rng, generate_branch_id),
        "saved_models": [
            make_saved_model(
                9,
                day=40,
                threshold=0.6,
                deviations=[0.0, 26_000.0, 15_000.0, 0.2, 2.5, 1.3, 0.8, 0.8],
            ),
            make_saved_model(
                2,
                day=10,
                weights=[0.0] * 8,
                intercept=0.0,
                employment_levels=[],
                age_group_levels=[],
            ),
            make_saved_model(
                5, day=40, weights=[0.5, -0.5, 0.5, 0.0, -0.0, 2.0, -2.0, 0.1]
            ),
            make_saved_model(7, day=70, threshold=0.45),
        ],
    }


def _edge_case_feed(rng, generate_branch_id):
    applications, outcomes = [], []
    delays = [
        None,
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(hours=-3),
    ]
    for key in [*range(-3, 250), 2**62, 2**62 + 1]:
        for revision in rng.sample(
            range(1, 90), 60 if key == 0 else rng.choice([1, 1, 2, 3])
        ):
            row = make_application(
                key,
                revision,
                rng.randrange(400) / 4,
                branch_id=generate_branch_id(),
                **generate_attributes(rng),
            )
            delay = rng.choice(delays)
            row["submitted_at"] = None if delay is None else row["received_at"] - delay
            if rng.random() < 0.02:
                row["income"] = rng.choice([9_999_999_999, -9_999_999_999])
            applications += [row] * (150 if key == 1 else rng.choice([1, 1, 1, 2]))
        for _ in range(rng.choice([0, 1, 1, 1, 3])):
            application_id = key if rng.random() < 0.9 else key + 1_000
            outcome_row = outcome(
                len(outcomes),
                application_id,
                generate_label(rng, row),
                rng.choice([100, 100, 130, 165]),
            )
            outcomes += [outcome_row] * rng.choice([1, 1, 2])
    rng.shuffle(applications)
    rng.shuffle(outcomes)
    return applications, outcomes


def _edge_case_lines():
    files = {
        "only_header.csv": [],
        "odd_lines.csv": EDGE_CASE_LINES,
        "plain.csv": [VALID_LINE] * 3,
    }
    for index, field in enumerate(EDGE_CASE_FIELDS):
        valid_fields = VALID_LINE.split(",")
        files[f"field_{index}.csv"] = [
            ",".join([*valid_fields[:pos], field, *valid_fields[pos + 1 :]])
            for pos in (0, 4, 7, 9)
        ]
    numbered_lines = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate([VALID_LINE, *lines], start=1)
    ]
    columns = ("line_id", "file_name", "line_no", "line_text")
    return [dict(zip(columns, (key, *line))) for key, line in enumerate(numbered_lines)]


def _edge_case_scores(rng, generate_branch_id):
    scorers = {
        "smooth": lambda label: (rng.random() + 0.4 * label) / 1.4,
        "percent": lambda label: rng.randint(30 * label, 70 + 30 * label) / 100,
        "Percent": lambda label: rng.choice([0.0, -0.0, 0.07, 0.29, 0.5, 0.57, 1.0]),
        "constant": lambda label: 0.5,
        "crowded": lambda label: 0.7002 + (rng.random() + label) * 1e-9,
        "neighbours": lambda label: rng.choice([0.3, math.nextafter(0.3, 1)]),
        "～ only good": lambda label: rng.random() if label else None,
        "\U0001f600 only bad": lambda label: 99.0 if label else rng.random(),
        "": lambda label: float(1 - label),
        "unusable": lambda label: math.nan,
    }
    rows = []
    for scorer in rng.choices(
        list(scorers), weights=[8, 6, 1, 1, 2, 1, 1, 1, 1, 1], k=2500
    ):
        label = rng.randint(0, 1)
        row = {
            "applicant_id": rng.choice([7, rng.randrange(200), rng.randrange(1_500)]),
            "scorer": scorer,
            "branch_id": generate_branch_id(),
            "scored_at": datetime(2024, rng.choice([1, 2, 4, 12]), 1)
            - timedelta(hours=rng.choice([0, 1, -170])),
            "prob_good": (
                rng.choice(INVALID_PROBABILITIES)
                if rng.random() < 0.05
                else scorers[scorer](label)
            ),
            "label": rng.choice([None, -1, 2]) if rng.random() < 0.05 else label,
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
