"""Small input tables covering many edge cases. All text and malformed records are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LABELS = ["relevant", "needs_water", "first-aid", "Storm.Damage", "never set"]
HOT_ID = 5_000_000_011
START = datetime(2025, 3, 8, 22)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\f",
    "NA",
    "null",
    "x",
    "Send tents!",
    "SEND TENTS!",
    "RT we need first-aid",
    "Sent 3.5 tons. \f Need more.  ",
    "Dr. X says\r\nstay. Go?\tNo!\n",
    'He said "go", then ""left"" \\ twice\\',
    "at http://a.org/x?y=1, now",
    "HTTP://A.ORG/~me#top https://a.org http://a.org/b",
    "Café can't open \U0001f30a\U0001f30a ～",
    "peoples people person children",
    "#water, water, water water",
    "a-" * 6000 + "z " + "water tents. " * 300,
]

FILLER = [
    f"{stem}{suffix}" for stem in ("ba", "ko", "mi", "tru") for suffix in "dlnprstvxz"
]


def pack_labels(values, separator="-"):
    return ";".join(
        f"{label}{separator}{value}" for label, value in zip(LABELS, values)
    )


EDGE_CASE_LABELS = [
    None,
    "",
    ";",
    pack_labels("10"),
    pack_labels("10100") + ";extra-1",
    pack_labels("10100") + ";",
    pack_labels("10100") + " ",
    pack_labels("10100", "="),
    pack_labels("10100").upper(),
    pack_labels(["1", "10", "0", "0", "0"]),
    pack_labels(["1", "x", "0", "\U0001f30a", "0"]),
    pack_labels(["1", "٣", "0", "0", "0\n"]),
    pack_labels("31000"),
    ";".join(reversed(pack_labels("11000").split(";"))),
    "relevant-1;;first-aid-0;1;-0",
]

EDGE_CASE_SENTENCES = [
    (["Send", "water", "!"], ["VB", "NN", "."]),
    (["WATER", "is", "low"], ["NN", "VBZ", "JJ"]),
    (["too", "few"], ["RB"]),
    (["a", None], ["DT", "NN"]),
    ([], []),
    (None, ["NN"]),
]

EDGE_CASE_RECORDS = {
    "messages": [
        "id,message,original,genre",
        '7001,"late, with ""quotes""\nand a break",,news',
        '"7002",NA, ,"direct"',
        ",no id,,social",
        '"","","",""',
        '-3,"""",back\\slash,news',
        f"{HOT_ID},forwarded again,,social",
        '7003,"unclosed,,news',
        '7004,stray"quote,,news',
        '7005,"a"b,,news',
        "7006,bare\nbreak,,news",
        "7007,too,few",
        "7008,too,many,fields,",
        "",
        " 7009,space,,news",
        "+7010,plus,,news",
        "1234567890123456789,too long,,news",
        '"7011,",comma,,news',
        '7012,"' + '"",' * 20000 + '",,news',
    ],
    "categories": [
        "id,categories",
        f"7001,{pack_labels('11000')}",
        f"6000,{pack_labels('10000')}",
        f"2000,{pack_labels('00100')}",
        f"{HOT_ID},{pack_labels('11110')}",
        "6001,",
        ",",
        "id,message,original,genre",
        "7002",
    ],
    "other": ["1,ignored"],
}


def _generate_labelled_text(rng):
    water, aid, storm = (int(rng.random() < 0.2) for _ in range(3))
    words = rng.choices(FILLER, k=rng.randint(1, 6))
    words += ["water"] * water + ["bandages"] * aid + ["storm"] * storm
    rng.shuffle(words)
    text = rng.choice(["", "", "Send ", "Children wait. Need "]) + " ".join(words)
    return (
        text,
        f"{2 if rng.random() < 0.03 else max(water, aid, storm)}{water}{aid}{storm}0",
    )


def _generate_raw_tables(rng):
    genres = ["direct"] * 6 + ["news"] * 6 + [None, "", "Direct", "news ", "a/b=c"]
    messages = []
    categories = [
        (-5, None),
        (-4, ""),
        (-1, pack_labels("10000")),
        (-1, "z" + pack_labels("1")),
    ]
    for message_id in range(300):
        text, label_values = _generate_labelled_text(rng)
        messages.append(
            (message_id, text, rng.choice([None, "", "текст"]), rng.choice(genres))
        )
        categories.append((message_id, pack_labels(label_values)))
    for message_id, text in enumerate(EDGE_CASE_TEXTS, start=1000):
        messages += [(message_id, text, None, "direct"), (None, text, None, "news")]
        categories.append((message_id, pack_labels("10000")))
    for message_id, packed_labels in enumerate(EDGE_CASE_LABELS, start=2000):
        messages.append((message_id, _generate_labelled_text(rng)[0], None, "news"))
        categories += [(message_id, packed_labels), (None, packed_labels)]
    messages += [
        (HOT_ID, f"Leave now! {rng.choice(FILLER)}", None, "news") for _ in range(700)
    ]
    messages += [
        (None, None, None, None),
        (None, "", "", ""),
        (6000, "unlabelled", None, "radio"),
    ]
    messages += [
        (1, "second text", None, "news"),
        (2, messages[2][1], "other original", "news"),
    ]
    categories += [
        (HOT_ID, pack_labels("10010")),
        (3, pack_labels("21100")),
        (7001, pack_labels("10000")),
    ]
    return messages + rng.sample(messages, 30), categories + rng.sample(categories, 30)


def _generate_predictions(rng):
    def generate_label_vector():
        valid = [
            rng.choice([0, 1, 1, 2]),
            rng.randint(0, 1),
            int(rng.random() < 0.1),
            0,
            1,
        ]
        malformed = [None, [], valid[:2], [*valid, 12], [None, *valid[1:]]]
        return rng.choice(malformed) if rng.random() < 0.15 else valid

    rows = []
    for message_id in range(200):
        truth = generate_label_vector()
        genre = rng.choice(["direct", "news", "social", "News", None])
        prediction = truth if rng.random() < 0.5 else generate_label_vector()
        rows.append(
            (message_id, message_id % 3, message_id % 4, genre, truth, prediction)
        )
    tied_candidate_rows = [
        (message_id, 3, *rest)
        for message_id, candidate, *rest in rows
        if candidate == 1
    ]
    return rows + tied_candidate_rows + rows[:1] + [(0, 4, 0, "news", None, [1])]


def write_edge_case_tables(output_dir):
    rng = random.Random(7)

    def generate_timestamp():
        return START + timedelta(minutes=30 * rng.randrange(12))

    messages, categories = _generate_raw_tables(rng)
    texts = [*EDGE_CASE_TEXTS, *(_generate_labelled_text(rng)[0] for _ in range(40))]
    records = [
        (kind, text) for kind, lines in EDGE_CASE_RECORDS.items() for text in lines * 2
    ]
    corrected_ids = [1, 2, 3, 3, 3, 6000, 7001, 9999, HOT_ID]
    corrections = [
        (
            correction_id,
            rng.choice(corrected_ids),
            rng.choice(EDGE_CASE_LABELS),
            generate_timestamp(),
        )
        for correction_id in range(40)
    ]
    incoming = [
        (request_id, text, generate_timestamp())
        for request_id, text in enumerate(texts + texts[:5])
    ]
    int_list_type = pa.list_(pa.int32())
    tables = {
        "messages": (messages, "id message original genre"),
        "categories": (categories, "id categories"),
        "csv_records": (
            [
                (record_id, record_id % 3, kind, generate_timestamp(), text)
                for record_id, (kind, text) in enumerate(records)
            ],
            "record_id file_id kind delivered_at csv_text",
        ),
        "label_corrections": (
            corrections + corrections[::4],
            "correction_id id categories corrected_at",
        ),
        "incoming": (incoming + incoming[::3], "request_id message sent_at"),
        "past_predictions": (
            _generate_predictions(rng),
            "id candidate fold genre truth prediction",
        ),
        "probe_messages": (list(enumerate(texts[:30])), "probe_id message"),
        "tagged_sentences": (
            [
                (
                    sentence_id,
                    *EDGE_CASE_SENTENCES[sentence_id % len(EDGE_CASE_SENTENCES)],
                )
                for sentence_id in range(40)
            ],
            "sentence_id tokens tags",
        ),
        "lemmas": (
            [
                ("tents", "tent"),
                ("peoples", "people"),
                ("people", "person"),
                ("children", "child"),
                ("sent", "send"),
                ("unused", "use"),
            ],
            "form lemma",
        ),
        "word_tags": (
            [
                ("send", "VB"),
                ("need", "VBP"),
                ("leave", "VBD"),
                ("child", "NN"),
                ("water", "NN"),
            ],
            "token tag",
        ),
    }
    column_types = {
        "candidate": pa.int32(),
        "fold": pa.int32(),
        "truth": int_list_type,
        "prediction": int_list_type,
    }
    for table_name, (rows, column_names) in tables.items():
        columns = zip(column_names.split(), zip(*rows))
        arrow_table = pa.table(
            {name: pa.array(values, column_types.get(name)) for name, values in columns}
        )
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
