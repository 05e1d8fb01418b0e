"""Surrogates on personal data and secrets that are made up for the test."""

import ipaddress
import re

from pyspark.sql import functions as F

from wavelens.llm import surrogates
from wavelens.llm.surrogates import replace_personal_data

ENTITIES = ["jo.doe34@mail7.example.com", "a@b.net", "10.20.30.40", "+1 (017) 555-7713", "4539578763621486",
            "4539 5787 6362 1486", 'token = "9233a8ecf7c5b09fe594"', "DE44 5001 0517 5407 3249 31", "123-45-6789",
            "Mrs. Jane Roe", "Herr Müller", "Госпожа Анна Иванова", "9807915762804490"]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def shape(value):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", value))


def test_types_formats_and_coreference(spark):
    texts = [f"See {e}, now." for e in ENTITIES] + [
        "", None, "Nothing to hide, version 2.0. or 3.14.15", "JO.DOE34@mail7.example.com jo.doe34@mail7.example.com",
        "Mrs Roe", "; ".join(ENTITIES), "; ".join(ENTITIES)]
    docs = spark.createDataFrame([(i, t, "kept", "x") for i, t in enumerate(texts)],
                                 "doc_id int, text string, digest string, count string")
    rows = {r.doc_id: r for r in replace_personal_data(docs, "key", count="count").collect()}
    assert len(rows) == len(texts) and {r.digest for r in rows.values()} == {"kept"}
    new = [rows[i].text.removeprefix("See ").removesuffix(", now.") for i in range(len(ENTITIES))]
    assert [rows[i]["count"] for i in range(len(texts))] == [1] * 13 + [0, 0, 0, 2, 1, 13, 13]
    assert not set(new) & set(ENTITIES) and len(set(new)) == len(new)
    assert rows[18].text == rows[19].text == "; ".join(new)
    assert (rows[13].text, rows[14].text, rows[15].text) == (texts[13], texts[14], texts[15])
    for i in (3, 4, 5, 8, 12):
        assert shape(new[i]) == shape(ENTITIES[i])
    assert re.fullmatch(r"[a-z]{2}\.[a-z]{3}\d\d@example\.com", new[0]) and new[3].startswith("+1 (")
    assert re.fullmatch(r"token = \"[0-9a-f]{20}\"", new[6])
    assert luhn(new[4]) and new[4] == new[5].replace(" ", "")
    upper, lower = rows[16].text.split()
    assert upper.split("@")[0].lower() == lower.split("@")[0] == new[0].split("@")[0]
    title, given, surname = new[9].split()
    assert (title, given in surrogates.GIVEN_NAMES["f", "latin"]) == ("Mrs.", True)
    assert rows[17].text.split()[1] == surname and new[10].startswith("Herr ")
    assert new[11].split()[1] in surrogates.GIVEN_NAMES["f", "cyrillic"]
    assert re.fullmatch("[А-я]+", new[11].split()[2])
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_many_short_addresses_stay_distinct(spark):
    local = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghij"] + list("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(f"{x}@mail.org",) for x in local], "text string")
    new = [r.text for r in replace_personal_data(docs.repartition(3), "key").collect()]
    assert len(set(new)) == len(new) and not set(new) & {f"{x}@mail.org" for x in local}


def test_secrets_of_any_length(spark):
    # Made up for the test.
    secrets = ["hunter2", "x", "***", "it's-me", "eyJhbGci.Oi9" * 30, "k3y-" * 5000]
    texts = [f'password = "{s}";' for s in secrets] + [f'token: "{secrets[4]}"', 'token = "id"']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert new[7] == texts[7]
    for i, text in enumerate(texts[:7]):
        assert new[i] != text and re.fullmatch(r"(password =|token:) \"[^\"]+\";?", new[i])
    assert [len(new[i]) for i in (0, 4, 5, 6)] == [len(texts[i]) for i in (0, 4, 5, 6)]
    assert "s-me" not in new[3] and not any(new[4][i:i + 12] in texts[4] for i in range(12, 360))


def test_phone_numbers_of_many_countries(spark):
    # Made up for the test.
    phones = ["+33 1 23 45 67 89", "+31 6 12345678", "+61 2 9374 4000", "+44 (0)20 7946 0958", "+4930123456", "(017) 555-7713",
              "030/1234567", "01 23 45 67 89", "0171-2345678", "555-123-4567", "1-800-555-1234"]
    others = ["01.02.2024 10", "2024-01-10 08:30", "1 000 000", "0.12345678", "3.14.15", "+12"]
    docs = spark.createDataFrame([(x, f"Call {x}, or not.") for x in phones + others], "old string, text string")
    new = {r.old: r.text for r in replace_personal_data(docs, "key").collect()}
    assert [x for x in others if new[x] != f"Call {x}, or not."] == []
    assert [x for x in phones if x in new[x] or shape(new[x]) != shape(f"Call {x}, or not.")] == []


def test_no_python_in_the_plan(spark, capsys):
    replace_personal_data(spark.createDataFrame([("a@b.org",)], "text string").select(F.upper("text").alias("text")),
                          "key").explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_long_runs_without_spaces(spark):
    # Made up for the test: nothing here is an address, but each begins like one.
    labels = "x@" + "a." * 20_000 + "1"
    texts = [labels, "1.a." * 10_000, "a" * 100_000 + "@", "jo@" + "sub." * 8 + "mail.org"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs, "key").collect()}
    assert (new[1], new[2]) == (texts[1], texts[2])
    assert new[3].split("@")[0] != "jo"


def test_secrets_without_quotes(spark):
    # Made up for the test.
    found = {"password=hunter2secret": "password=", "api_key: 9f8a7b6c5d4e3f2a": "api_key: ",
             "AWS_SECRET_ACCESS_KEY=wJalr7UtnFEMI/K7MDENG": "AWS_SECRET_ACCESS_KEY=",
             "Authorization: Bearer eyJhb6ciOi.J9-x_z": "Authorization: Bearer ", '{"password": "hunter2"}': '{"password": "'}
    others = ["the secret: nobody knew", "token = next_token2(x)", "Bearer of good news", "password: None", "token: 12345678"]
    docs = spark.createDataFrame([(t, t) for t in [*found, *others]], "old string, text string")
    new = {r.old: r.text for r in replace_personal_data(docs, "key").collect()}
    assert [t for t in others if new[t] != t] == []
    for text, head in found.items():
        assert new[text].startswith(head) and new[text] != text and len(new[text]) == len(text)


def test_one_secret_under_two_names(spark):
    docs = spark.createDataFrame([("password=hunter2secret token=\"hunter2secret\"",)], "text string")
    new = replace_personal_data(docs, "key").first().text
    first, second = re.fullmatch(r"password=(\S+) token=\"(\S+)\"", new).groups()
    assert first == second != "hunter2secret"


def test_addresses_of_version_six(spark):
    found = ["2001:db8::1", "fe80::1ff:fe23:4567:890a", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"]
    others = ["12:30:45", "00:1a:2b:3c:4d:5e", "std::abs", "a::b1", "dead::beef::x"]
    docs = spark.createDataFrame([(t, f"At {t}, yes") for t in found + others], "old string, text string")
    new = {r.old: r.text for r in replace_personal_data(docs, "key").collect()}
    assert [t for t in others if new[t] != f"At {t}, yes"] == []
    assert all(ipaddress.ip_address(new[t][3:-5]) != ipaddress.ip_address(t) for t in found)


def test_time_stamps_are_no_cards(spark):
    texts = ["1700000000000", "17000000000001", "12345678901234567890"]
    docs = spark.createDataFrame([(t,) for t in [*texts, "3782 822463 10005"]], "text string")
    *same, card = [r.text for r in replace_personal_data(docs, "key").collect()]
    assert same == texts and luhn(card) and shape(card) == "9999 999999 99999" and card != "3782 822463 10005"


def test_a_family_keeps_one_surname(spark):
    given = [a + b for a in ("Al", "Ber", "Chris", "Dan", "Ed", "Fred", "Gus", "Hal") for b in ("an", "o", "ton", "win", "y")]
    people = ["Mr Smith", "Mrs Smith", *(f"Mr {g} Smith" for g in given), *(f"Mr {g} Jones" for g in given)]
    docs = spark.createDataFrame([(p, p) for p in people], "old string, text string")
    new = {r.old: r.text for r in replace_personal_data(docs.repartition(3), "key").collect()}
    surnames = {(p.split()[-1], n.split()[-1]) for p, n in new.items()}
    assert len(surnames) == 2 and len(set(new.values())) == len(people) and not set(new.values()) & set(people)


def test_each_application_draws_its_own_key(spark):
    drawn = surrogates.session_key(spark)
    assert len(drawn) == 64 and drawn == surrogates.session_key(spark)
    spark.conf.set("spark.wavelens.surrogateKey", "mine")
    try:
        assert surrogates.session_key(spark) == "mine"
    finally:
        spark.conf.unset("spark.wavelens.surrogateKey")
