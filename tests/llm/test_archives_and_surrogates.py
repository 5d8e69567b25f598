"""Web archives read back, and surrogates for personal data."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from hackney.llm import surrogates, warc
from hackney.session import run_dir


def test_archives_round_trip(spark):
    long, other = "é" * 600, "<p>" + "b" * 2000
    rows = [
        (1, "http://a.example/1", long), (2, None, long), (9, "http://a.example/ 9\r\nX: y", long),
        (3, "http://a.example/3", other), (4, "http://a.example/4", "short"), (5, "", "short"),
        (6, "http://a.example/6", None), (7, "http://a.example/7", ""), (None, None, "no id"),
        (8, "http://a.example/8", "line\r\n\r\nWARC/1.1\r\n"), (8, "http://a.example/8", "again"),
        (10, "x", "c" * 999), (11, "x", "c" * 999), (12, "x", "d" * 1000), (13, "x", "d" * 1000),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.selectExpr("*", "'clash' AS digest", "'clash' AS original", "1 AS frame").repartition(2)
    index = warc.write_archives(pages, run_dir(spark, "archives"), frame_bytes=3000)
    found = sorted(map(tuple, warc.read_archives(index).collect()), key=str)
    revisits = {1: 9, 2: 9, 12: 13}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        target = revisits.get(page_id)
        kind = "response" if target is None else "revisit"
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, target))
    assert found == sorted(expected, key=str)
    # A plain Zstandard reader sees ordinary WARC records.
    bundle = index.select("bundle").first().bundle.removeprefix("file:")
    with open(bundle, "rb") as file:
        content = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    one = warc.read_archives(index.where("page_id = 3")).collect()
    assert [r.page_id for r in one] == [3]
    empty = warc.write_archives(pages.where("false"), run_dir(spark, "archives"))
    assert warc.read_archives(empty).count() == 0


# All persons, addresses, numbers and tokens below are made up for this test.
TEXTS = {
    1: "Mail jane.roe@mail.example.com or call +1 (202) 555-0143. Maria Lopez wrote; Lopez signed.",
    2: "Again jane.roe@mail.example.com, from 10.20.30.40 with card 4111111111111111.",
    3: "Call (202) 555-0143 or write to Maria Lopez. SSN 123-45-6789, api_token = 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    4: "Nothing personal here: version 1.2.3, 42 apples, 2018-05-06.",
    5: "", 6: None, 7: "9" * 100_000, 8: "Анна Петрова",
}


def surrogate(rows, doc_id, kind):
    row = rows[doc_id]
    return [row.text[e.start: e.start + e.length] for e in row.entities if e.kind == kind]


@pytest.fixture(scope="module")
def replaced(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").selectExpr("*", "1 AS entities")
    return {r.doc_id: r for r in surrogates.with_surrogates(docs, "test key").collect()}


def test_surrogates_hide_and_stay_consistent(replaced):
    for original in ("jane.roe", "555-0143", "Maria", "Lopez", "10.20.30.40", "4111111111111111",
                     "123-45-6789", "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "Анна"):
        assert not any(original in (r.text or "") for r in replaced.values()), original
    assert surrogate(replaced, 1, "email") == surrogate(replaced, 2, "email")
    digits = lambda values: ["".join(filter(str.isdigit, v))[-10:] for v in values]
    assert digits(surrogate(replaced, 1, "phone")) == digits(surrogate(replaced, 3, "phone"))
    first, again = surrogate(replaced, 1, "surname")
    assert first == again == surrogate(replaced, 3, "surname")[0]
    assert surrogate(replaced, 1, "given_name")[0] in surrogates.GIVEN_NAMES["female latin"].split()
    assert surrogate(replaced, 8, "given_name")[0] in surrogates.GIVEN_NAMES["female cyrillic"].split()
    assert surrogates.passes_luhn(surrogate(replaced, 2, "card")[0])
    assert all(r.collisions == 0 for r in replaced.values())


def test_other_text_stays(replaced):
    assert all(replaced[i].text == TEXTS[i] for i in (4, 5, 6, 7))


def test_distinct_entities_get_distinct_surrogates():
    maker = surrogates.SurrogateMaker(b"key")
    numbers = [f"555-{i:04d}" for i in range(3000)]
    assert len({maker.number("phone", n) for n in numbers}) == len(numbers)
    addresses = [f"10.0.{i}.{j}" for i in range(40) for j in range(40)]
    assert len({maker.ip(a) for a in addresses}) == len(addresses)


# All persons in these sentences are made up for this test.
NAMED = [
    ("Contact John Smith. Smith and John agreed.", "John Smith"), ("Dr Maria Lopez", "Maria Lopez"),
    ("Herr Hans Klein", "Hans Klein"), ("Sophie Martin called.", "Sophie Martin"), ("Yesterday Ahmed Khan", "Ahmed Khan"),
    ("Olivia Brown", "Olivia Brown"), ("Ask Wei Zhang", "Wei Zhang"), ("Frau Quilling kam.", "Quilling"),
    ("señora Muldez", "Muldez"), ("Mary Jane Watson", "Mary Jane Watson"), ("JOHN SMITH", "JOHN SMITH"),
    ("Ludwig van Bergen", "Ludwig Bergen"), ("John F. O'Brady", "John O'Brady"), ("Anna-Maria Vogel", "Anna-Maria Vogel"),
    ("Прислала Ольга Смирнова", "Ольга Смирнова"),
]


@pytest.mark.parametrize("text, names", NAMED)
def test_names_are_found_wherever_they_stand(text, names):
    found, _, collisions = surrogates.replace_entities(text, surrogates.SurrogateMaker(b"key"))
    assert not any(name in found for name in names.split()) and collisions == 0
    assert found.split()[0] == text.split()[0] or text.startswith(names.split()[0])


def test_given_names_get_distinct_surrogates():
    names = [name for group in surrogates.GIVEN_NAMES.values() for name in group.split()]
    maker = surrogates.SurrogateMaker(b"key")
    assert len({maker.given_name(name) for name in names}) == len(set(names)) == len(names)
    text = "Mark The date. In The Hague, Will You come? Tara" + " la" * 1000
    assert surrogates.replace_entities(text, maker)[0] == text


# All numbers and passwords below are made up for this test.
@pytest.mark.parametrize("notations", [
    ["+12025550143", "2025550143", "(202) 555-0143", "+1 202 555 0143", "1-202-555-0143"],
    ["+49 30 1234567", "030 1234567", "030/1234567", "(030) 1234567", "+49 (0)30 1234567", "0049301234567"],
    ["06 12 34 56 78", "0612345678", "06.12.34.56.78", "+33 6 12 34 56 78"],
    ["612 34 56 78", "+34 612 345 678"],
])
def test_phone_notations_share_a_surrogate(notations):
    maker = surrogates.SurrogateMaker(b"key")
    numbers = set()
    for notation in notations:
        found, places, _ = surrogates.replace_entities(f"Call {notation}, please.", maker)
        assert [(p["kind"], p["start"], p["length"]) for p in places] == [("phone", 5, len(notation))]
        digits = "".join(filter(str.isdigit, found))
        assert digits != "".join(filter(str.isdigit, notation))
        numbers.add(digits[-9:])
    assert len(numbers) == 1


@pytest.mark.parametrize("text, secret", [
    ("password: hunter2", "hunter2"), ('{"password": "p@ss w0rd!"}', "p@ss w0rd!"), ("pwd=!@#$%^", "!@#$%^"),
    ("Passwort: geheim.", "geheim"), ("api_key = Zx9$k", "Zx9$k"), ("token: ab.cd~12/34", "ab.cd~12/34"),
])
def test_short_secrets_are_replaced(text, secret):
    found, places, _ = surrogates.replace_entities(text, surrogates.SurrogateMaker(b"key"))
    assert secret not in found and [p["kind"] for p in places] == ["secret"]
    assert len(found) == len(text) and places[0]["length"] == len(secret)


def test_dates_and_amounts_are_no_phone_numbers():
    text = "2018-05-06 12:30, 06.12.2018 14:30, 05/06/2018 10:30, 0.1234567890, 1700000000, 3.14159265358; key: value"
    assert surrogates.replace_entities(text, surrogates.SurrogateMaker(b"key"))[0] == text


def test_names_in_all_scripts_are_replaced():
    """Names invented for this test."""
    maker = surrogates.SurrogateMaker(b"key")
    for text in ("Dr Παπαδόπουλος", "Mr Øå", "Mrs Þórðardóttir", "Mr Őz", "Prof. Æbelø"):
        found, places, collisions = surrogates.replace_entities(f"We met {text} today.", maker)
        assert len(places) == 1 and collisions == 0
        name, other = text.split()[1], found.split()[3]
        assert len(name) == len(other) and name != other and other[0].isupper() and other[1:].islower()
    everyone = {maker.surname(a + b): a + b for a in "ØÅÆÞÐ" for b in "øåæþð"}
    assert len(everyone) == 25 and all(new != old for new, old in everyone.items())


def test_one_known_name_does_not_reveal_the_others():
    names = surrogates.GIVEN_NAMES["female latin"].split()
    maker = surrogates.SurrogateMaker(b"key")
    moves = {(names.index(maker.given_name(name)) - at) % len(names) for at, name in enumerate(names)}
    assert len(moves) > len(names) / 3 and 0 not in moves


def test_account_numbers_and_ipv6_addresses():
    """Examples from the public descriptions of both formats."""
    maker = surrogates.SurrogateMaker(b"key")
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"):
        found, places, _ = surrogates.replace_entities(f"Pay to {account}.", maker)
        new = found[7:-1]
        assert [p["kind"] for p in places] == ["account"] and new != account and new[:2] == account[:2]
        assert surrogates.account_remainder(new.replace(" ", "")) == 1 and len(new) == len(account)
    for address in ("2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"):
        found, places, _ = surrogates.replace_entities(f"Host {address} is up", maker)
        assert [p["kind"] for p in places] == ["ipv6"] and address not in found
    text = "At 12:30:45 use std::vector"
    assert surrogates.replace_entities(text, maker)[0] == text
