"""Small input tables that cover edge cases. All names, addresses and dialogue are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.tables import PURCHASE_PRODUCTS, REGISTER_PRODUCTS

START_TIME = datetime(2024, 12, 1, tzinfo=timezone.utc)
HOT_EMAIL = "desk@shop.example"
EMAILS = [
    None,
    "",
    "A1@shop.example",
    "a1@shop.example ",
    'a,"b"\n@shop.example',
    HOT_EMAIL,
]
EMAILS += [f"a{i}@shop.example" for i in range(25)]
NAMES = [
    None,
    "",
    " Ann ",
    'Bo "B" Lee',
    "Lee, Bo",
    "two\nlines",
    "old\r\nend",
    "lone\rreturn",
    "李雷",
    "#1 \\",
    '"',
]
SCORES = [
    None,
    None,
    nan,
    inf,
    -inf,
    0.0,
    -2.0,
    1.0,
    2.5,
    2.5,
    3.125,
    4.0,
    5.0,
    5.0,
    30.0,
]
RECENCIES = [None, nan, inf, -3.0, 0.0, 10.5, 200.0, 364.5, 365.0, 999.0, 1000.0]
INT32_COLUMNS = {
    *("epaper", "open_email", "max_recency", "min_open_prob", "num_people", "tag"),
    *("epoch_no", "pos", "target_token", "height", "width", "channels"),
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables as Parquet files."""
    rng = random.Random(seed)
    tables = {
        **_generate_campaign_tables(rng),
        "ratings": _generate_ratings(rng),
        "event_sequences": _generate_event_sequences(rng),
        "monthly_series": _generate_monthly_series(rng),
        "qa_pairs": _generate_qa_pairs(rng),
        "token_outputs": _generate_token_outputs(rng),
        "images": _generate_images(rng),
        "encoder_outputs": _generate_encoder_outputs(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.cast(pa.schema(map(_downcast_field, table.schema))),
            output_dir / f"{name}.parquet",
        )


def _downcast_field(field: pa.Field) -> pa.Field:
    if pa.types.is_struct(field.type):
        return field.with_type(pa.struct(map(_downcast_field, field.type)))
    if pa.types.is_list(field.type):
        return field.with_type(pa.list_(pa.float32()))
    return field.with_type(pa.int32()) if field.name in INT32_COLUMNS else field


def _rows(
    rng: random.Random, count: int, key: str | None, **choices: list
) -> list[dict]:
    """Generate rows by sampling each column from `choices`. IDs in `key`, if given, start negative and have gaps."""
    return [
        ({key: 3 * i - 10} if key else {})
        | {name: rng.choice(values) for name, values in choices.items()}
        for i in range(count)
    ]


def _generate_campaign_tables(rng: random.Random) -> dict[str, list[dict]]:
    purchases = _rows(
        rng,
        60,
        "row_id",
        email=EMAILS,
        **dict.fromkeys(PURCHASE_PRODUCTS, SCORES),
        recency=RECENCIES,
    )
    purchases[0] |= {"email": HOT_EMAIL, "recency": 5.0}
    purchases[1] |= dict.fromkeys(PURCHASE_PRODUCTS, None)
    purchases[2] |= dict.fromkeys(PURCHASE_PRODUCTS, 0.0)
    purchases += [purchases[3] | {"row_id": 1000 + i} for i in range(9)]
    campaigns = ["2024_a", "2024_NOW_OPEN", "2025 b+c", "2025_é%20", "2023_old"]
    suffixes = [
        "_OPEN.csv",
        "_NOT_OPEN.csv",
        "_NOT_OPEN.csv",
        "_open.csv",
        "_OPEN.csv.bak",
    ]
    sends = _rows(
        rng,
        700,
        "send_id",
        file_name=[campaign + suffix for campaign in campaigns for suffix in suffixes],
        full_name=NAMES,
        email=EMAILS + [HOT_EMAIL] * 15,
        band=[None, "", "gold"],
        open_email=[None, 0, 1],
    )
    requests = _rows(
        rng,
        50,
        "request_id",
        sent_at=[START_TIME],
        list_method=["threshold", "headcount"] * 5 + ["Threshold", None],
        product_category=["news", "book", "course"] * 4 + ["forum", None],
        max_recency=[None, -1, 0, 11, 365, 365, 1000, 1000, 2**31 - 1],
        min_open_prob=[None, -1, 0, 25, 25, 50, 50, 100],
        num_people=[None, -1, 0, 1, 3, 3, 8, 2**31 - 1],
    )
    return {
        "purchase_scores": purchases,
        "register_scores": _rows(
            rng,
            40,
            None,
            email=[*EMAILS, "new@shop.example"],
            recency=RECENCIES,
            **dict.fromkeys(REGISTER_PRODUCTS, SCORES),
        )
        * 2,
        "members": _rows(
            rng,
            45,
            "member_id",
            full_name=NAMES,
            email=EMAILS,
            epaper=[1, 1, 1, 1, 0, 2, None],
            joined_on=[None, date(2020, 1, 1)],
        ),
        "campaign_sends": sends,
        "audience_requests": requests + requests[:15],
    }


def _generate_ratings(rng: random.Random) -> list[dict]:
    rating_values = [None, nan, inf, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0]
    rows = _rows(
        rng,
        300,
        None,
        user_id=range(-5, 55),
        item_id=[0] * 12 + list(range(-3, 22)),
        rating=rating_values,
    )
    edge_cases = [(100, 0, 0.0), (100, 1, 0.0), (101, 999, 4.0), (102, 2, -3.0)]
    return rows + [dict(zip(rows[0], values)) for values in edge_cases]


def _generate_event_sequences(rng: random.Random) -> list[dict]:
    events = [
        "add_cart",
        "View.Item",
        "editor's_pick",
        "CAFÉ",
        "a b",
        "x\ry",
        "home\thome",
        "pay\nstart",
        "a&b",
    ]
    texts = [
        " ".join(rng.choices(events, k=rng.choice([1, 3, 6, 45]))) for _ in range(30)
    ]
    return _rows(
        rng,
        83,
        "sequence_id",
        device_id=[None, None, *[7] * 12, *range(-4, 20)],
        logged_at=[START_TIME + timedelta(days=days) for days in (0, 30, 31, 40)],
        event_text=[None, "", "?!", " \t", *texts],
        side_value=[None, nan, inf, 0.5, 4.0],
        tag=[None, -1, 0, 0, 0, 0, 1, 1, 1, 5],
    )


def _generate_monthly_series(rng: random.Random) -> list[dict]:
    def make_reports(series_id: str, amounts: list, delay_days: int = 0) -> list[dict]:
        return [
            {
                "series_id": series_id,
                "month_start": date(2015 + month // 12, month % 12 + 1, 1),
                "amount": amount,
                "reported_at": START_TIME + timedelta(days=delay_days),
            }
            for month, amount in enumerate(amounts)
        ]

    def sample_amounts(count: int, *invalid_values: float | None) -> list:
        return [
            rng.choice(
                [*invalid_values, *(round(rng.uniform(-50, 900), 2) for _ in range(6))]
            )
            for _ in range(count)
        ]

    return [
        *make_reports("single", [5.0]),
        *make_reports("pair", [5.0, 7.0]),
        *make_reports("", [None, nan]),
        *make_reports("flat", [1234.56] * 30),
        *make_reports("straight", [10.0 * month for month in range(28)]),
        *make_reports("thirteen", sample_amounts(13)),
        *make_reports("gappy", sample_amounts(90))[::3],
        *make_reports("restated", sample_amounts(45, None, nan)),
        *make_reports("restated", sample_amounts(45, None, inf)),
        *make_reports("restated", sample_amounts(20, None, nan), delay_days=3) * 2,
    ]


def _generate_qa_pairs(rng: random.Random) -> list[dict]:
    words = [
        "Ka",
        "ka,",
        "do-re",
        "mi",
        "ÉTÉ",
        "好，",
        "a　b",
        "sos",
        "EOS",
        "x\ty",
        "l\nm",
        "v\x0bw",
        "[UNK]",
    ]
    words += [f"w{i}" for i in range(70)]
    texts = [
        " ".join(rng.choices(words[: 6 * count], k=count))
        for count in (1, 2, 2, 3, 5, 130) * 4
    ]
    rows = _rows(
        rng,
        70,
        "pair_id",
        question=[None, "", "?!", "sos mi eos", *texts],
        answer=[None, "", "...", "mi", *texts],
    )
    answers_by_question = {
        "loop": "la la la",
        **{
            f"upto{count}": " ".join(f"n{step}" for step in range(count))
            for count in (99, 100)
        },
    }
    return rows + [
        {
            "pair_id": 1000 + i,
            "question": question,
            "answer": answers_by_question[question],
        }
        for i, question in enumerate(answers_by_question)
    ]


def _generate_token_outputs(rng: random.Random) -> list[dict]:
    logits = [
        None,
        [],
        [1.0, None, 2.0],
        [nan, 1.0, 2.0],
        [inf, 0.0, 0.0],
        [1.0, 2.0, 2.0],
        [3e38, -3e38, 0.0],
    ]
    logits += [[rng.gauss(0, 3) for _ in range(4)] for _ in range(10)]
    rows = _rows(
        rng,
        120,
        "example_id",
        epoch_no=[1, 2],
        batch_id=range(9),
        pos=[0, 1],
        target_token=[-1, 0, 1, 2, 3, 9],
        logits=logits,
    )
    return [*rows, *rows[:30], rows[0] | {"epoch_no": 3, "target_token": 0}]


def _generate_images(rng: random.Random) -> list[dict]:
    def make_image(
        height: int, width: int, channels: int = 3, missing_bytes: int = 0
    ) -> dict:
        values = rng.choices(
            [0, 0, 10, 11, 90, 255], k=abs(height * width * channels) - missing_bytes
        )
        return {
            "height": height,
            "width": width,
            "channels": channels,
            "pixels": bytes(values),
        }

    invalid_images = [
        None,
        make_image(0, 4),
        make_image(4, 4, missing_bytes=1),
        make_image(3, 3, 2),
        make_image(-2, -2),
    ]
    images_by_folder = {
        "background": [
            None,
            make_image(12, 15, 4),
            make_image(9, 9, 1),
            make_image(20, 7),
        ],
        "character": [
            make_image(12, 15),
            make_image(3, 4, 1),
            make_image(1, 1),
            make_image(50, 40, 4),
            *invalid_images,
        ],
        "photo": [
            make_image(1, 700),
            make_image(601, 3, 1),
            make_image(55, 23, 4),
            make_image(9, 7),
            *invalid_images,
        ],
        "style": [make_image(6, 6), make_image(1, 2)],
        "render": [make_image(4, 5), None] * 6,
    }
    folder_image_pairs = [
        (folder, image)
        for folder, images in images_by_folder.items()
        for image in images
    ]
    return [
        {
            "image_id": image_id,
            "folder": folder,
            "subfolder": rng.choice([None, "b", "B", "é +%"]),
            "image": image,
            "content_id": (
                rng.choice([None, 999, 15, 16, 16, 17]) if folder == "render" else None
            ),
            "style_id": rng.choice([22, 22, 23]) if folder == "render" else None,
        }
        for image_id, (folder, image) in enumerate(folder_image_pairs)
    ]


def _generate_encoder_outputs(rng: random.Random) -> list[dict]:
    def make_output(
        subject_id: int, layer: str, height: int, channels: int, corruption_rate: float
    ) -> dict:
        activations = [
            rng.gauss(0, 1) * (1e4 if layer == "critic" and subject_id % 3 == 0 else 1)
            for _ in range(height * channels)
        ]
        if rng.random() < corruption_rate:
            activations = rng.choice(
                [
                    None,
                    activations[1:],
                    [nan, *activations[1:]],
                    [None, *activations[1:]],
                    [0.0] * len(activations),
                ]
            )
        prompt = (
            rng.choice([None, "a kite", "a kite", "a fox"])
            if layer == "prompt_embedding"
            else None
        )
        shape = {"height": height, "width": 1, "channels": channels}
        return {
            "subject_id": subject_id,
            "layer": layer,
            "prompt": prompt,
            **shape,
            "activations": activations,
        }

    rows = [
        make_output(subject_id, "prompt_embedding", 1, 32, 0.2)
        for subject_id in range(7)
    ]
    for subject_id in range(38):
        rows += [
            make_output(subject_id, "embedding", 1, 32, 0.2),
            make_output(subject_id, "critic", 1, 1, 0.2),
        ]
        rows += [
            make_output(
                subject_id,
                f"style_{depth}",
                rng.randint(1, 4),
                2 if subject_id == 25 else 4,
                0.02,
            )
            for depth in range(1, 6)
        ]
        rows.append(
            make_output(subject_id, "content", 3 if subject_id == 26 else 2, 3, 0.02)
        )
    return rows + rows[::4]
