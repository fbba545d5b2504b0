"""Fuzz tests that compare the three parsers with Python's standard library on mutated synthetic text."""

import csv
import io
import json
import random
import re
from datetime import datetime

from faultline.functions.fields import MISSING_TOKENS
from faultline.schemas import EQUIPMENT, WHOLE_FILES
from faultline.sources.failure_log import clean_lines
from tests.helpers import assert_rows, make_df, log_line


def mutate_text(rng, text, alphabet):
    """Insert, replace or delete a few characters."""
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


def parse_datetime_or_none(date_match):
    try:
        return (
            datetime(*[int(part or 0) for part in date_match.groups()])
            if date_match
            else None
        )
    except ValueError:
        return None


def clean_in_python(line):
    fields = (line.split("\t") + [""] * 6)[:6]
    date, _, sensor, _, *readings = fields
    dashed_match = re.search(
        r"(?a)(\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?))?", date
    )
    compact_match = re.fullmatch(
        "(....)(..)(..)(..)(..)(..)", re.sub("[^0-9]", "", date)
    )
    number_matches = [re.search(r"(?a)[+-]?\d*\.?\d+", reading) for reading in readings]
    return (
        parse_datetime_or_none(dashed_match) or parse_datetime_or_none(compact_match),
        None if sensor in MISSING_TOKENS else re.sub("[^0-9+-]", "", sensor),
        *[match and float(match[0]) for match in number_matches],
    )


def test_log_parser_matches_python_reference(spark):
    rng = random.Random(1)
    times = [
        "2020-02-29 23:59:50",
        "0001-01-01T00:00:00",
        "1900/02/28 20:00:00",
        "2019-9-3 1:2:3",
    ]
    lines = [
        mutate_text(rng, log_line(rng.choice(times)), "0469-+.: T\t٣")
        for _ in range(20_000)
    ]
    lines_df = make_df(spark, enumerate(lines), "n int, line_text string")
    expected = [(n, *clean_in_python(line)) for n, line in enumerate(lines)]
    assert_rows(clean_lines(lines_df, ["n"]), expected, tolerance=0)


def records_in_python(text):
    try:
        records = json.loads(text)
    except ValueError:
        return None
    is_object_array = isinstance(records, list) and all(
        isinstance(item, dict) for item in records
    )
    return records if is_object_array else None
