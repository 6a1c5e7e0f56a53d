"""Tests for spelling suggestions, using a brute-force reference and synthetic typos."""

import re
import unicodedata
from collections import Counter, defaultdict
from os.path import commonprefix

from cohortlake.reports.spellings import city_spelling_fixes
from tests.support import assert_rows, make_member, read_rows


def within_one_edit(a, b):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def expected_corrections(data_dir):
    counts_by_state = defaultdict(lambda: defaultdict(Counter))
    for row in read_rows(data_dir, "members"):
        nfc_city = unicodedata.normalize("NFC", row["city"] or "")
        if key := re.sub(r"[ \t\r\n]+", " ", nfc_city.lower()).strip(" "):
            counts_by_state[row["country"], row["state"]][key][row["city"]] += 1

    for state, counts_by_key in counts_by_state.items():
        stats_by_key = {
            key: (
                counts.total(),
                max(counts, key=lambda city, counts=counts: (counts[city], city)),
            )
            for key, counts in counts_by_key.items()
        }
        for key, counts in counts_by_key.items():
            best_match = max(
                stats
                for other_key, stats in stats_by_key.items()
                if within_one_edit(key, other_key)
            )
            is_typo = best_match[0] >= 5 * counts.total()
            row_count, suggested_city = best_match if is_typo else stats_by_key[key]
            for city in counts.keys() - {suggested_city}:
                yield *state, city, counts[city], suggested_city, row_count, (
                    "typo" if is_typo else "variant"
                )


def test_suggestions_match_brute_force_reference(spark, data_dir):
    assert_rows(
        city_spelling_fixes(spark, data_dir), list(expected_corrections(data_dir))
    )


def test_typos_are_rare_names_within_one_edit_in_same_state(spark, tables):
    typos = ["Alb", "lba", "Albaa", "Al\U0001f33fba", "Elba"]
    city_counts = {
        "Alba": 9,
        "ALBA ": 1,
        "Alma": 3,
        "Abla": 1,
        **dict.fromkeys(typos, 1),
    }
    members = [make_member(1, city, 2020) for city in Counter(city_counts).elements()]
    other_state_member = make_member(1, "Alb", 2020, state="y")
    fixes_df = city_spelling_fixes(
        spark, tables(members=[*members, other_state_member])
    )

    expected = [
        ("x", "ALBA ", "Alba", "variant"),
        *(("x", typo, "Alba", "typo") for typo in typos),
    ]
    assert_rows(fixes_df.select("state", "city", "suggested_city", "kind"), expected)
