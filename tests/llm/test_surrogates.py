import re

from marketlake.llm.surrogates import with_surrogates


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def test_surrogates_keep_form_and_identity(spark):
    # People, addresses and numbers are made up for the test.
    rows = [(1, "Write to Ann.Lee@mail.example.com, or anna@x.example.org!"), (2, "+1 (212) 555-0134 is Ann.Lee@mail.example.com"),
            (3, "Card 4111 1111 1111 1111, then 4111111111111112."), (4, "From 10.0.0.255. No 1.2.3.4.5 and 300.1.1.1"),
            (5, "Mrs. Maria Keller met Mr. Paul and Госпожа Иванова"), (6, "ssn 078-05-1120"), (7, None), (8, ""), (9, "nothing here"),
            (None, "ssn 078-05-1120"), (10, "$1 \\ é.12@mail7.example.com")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS value", "2 AS _place", "'x' AS kind")
    out = with_surrogates(docs, "key")
    assert out.columns == docs.columns
    new = {r.doc_id: r.text for r in out.collect()}
    assert len(new) == len(rows)
    assert (new[7], new[8], new[9]) == (None, "", "nothing here")
    shape = lambda s: re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", s))
    for i in (1, 2, 3, 6, 10):
        assert shape(new[i]) == shape(dict(rows)[i]) and new[i] != dict(rows)[i]
    address = re.search(r"\S+@\S+\.com", new[1])[0]
    assert address in new[2] and address != "Ann.Lee@mail.example.com" and address[0].isupper()
    assert new[2].startswith("+1 (") and new[6] == new[None]
    first, second = re.findall(r"\d[\d ]{14,}\d", new[3])
    assert luhn(first) == 0 and luhn(second) == luhn("4111111111111112") and first[0] == second[0] == "4"
    assert re.fullmatch(r"From (\d+\.){4} No 1.2.3.4.5 and 300.1.1.1", new[4]) and "10.0.0.255" not in new[4]
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+a [A-Z][a-z]+ met Mr\. [A-Z][a-z]+ and Госпожа [А-Я][а-я]+", new[5])


def test_many_entities_stay_distinct(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('at ', id % 100, '.', id div 100, '.7.7 now') AS text")
    new = [r.text for r in with_surrogates(docs, "key").collect()]
    assert len(set(new)) == 3000
    assert with_surrogates(docs.limit(0), "key").count() == 0


def test_phone_forms(spark):
    # Numbers are made up for the test.
    phones = ["+1 (212) 555-0134", "(212) 555-0134", "212-555-0134", "212.555.0134", "+1 212 555 0134", "1-212-555-0134", "+49 30 1234567",
              "+44 (0)20 7946 0958", "+33.1.23.45.67.89", "+493012345678", "030 1234567", "0049 30 1234567", "(030) 1234567", "555-0134", "+290 2345"]
    others = ["2024-01-15", "05.11.2024", "1.234.567", "3.14159265", "0.12345678", "1999 2000 2001", "12 345 678", "300.1.1.1", "1234567", "10-20"]
    docs = spark.createDataFrame([(i, f"Call {x}, or {x}. Thanks") for i, x in enumerate(phones + others)], "doc_id long, text string")
    new = {r.doc_id: r.text for r in with_surrogates(docs, "key").collect()}
    for i, phone in enumerate(phones):
        first, second = re.fullmatch(r"Call (.+), or (.+)\. Thanks", new[i]).groups()
        assert first == second != phone and re.sub(r"\d", "9", first) == re.sub(r"\d", "9", phone)
    assert new[6].startswith("Call +49 ") and new[14].startswith("Call +290 ")
    assert [new[i] for i in range(len(phones), len(new))] == [f"Call {x}, or {x}. Thanks" for x in others]


def test_surrogates_never_run_out(spark):
    # Names and addresses are made up for the test: more surnames than there are short surrogates, and all one-letter addresses.
    names = spark.range(70_000).selectExpr("concat('Mr ', initcap(translate(lpad(id, 5, '0'), '0123456789', 'abcdefghij'))) AS text")
    letters = "abcdefghijklmnopqrstuvwxyz"
    emails = spark.createDataFrame([(f"{a}@{b}.com",) for a in letters for b in letters], "text string")
    docs = names.union(emails)
    new = with_surrogates(docs, "key")
    assert new.distinct().count() == docs.count() == 70_676
    assert new.join(docs, "text").count() == 0


def test_one_identity_in_many_spellings(spark):
    # People, addresses and numbers are made up for the test.
    rows = ["Mr Smith, Mr. Smith and (Smith)", "(212) 555-0134; 212-555-0134; +1 212.555.0134", "a.b@x.com A.B@X.com", "John Carter left. Then Carter's Carterfield",
            "4111 1111 1111 1111, 4111-1111-1111-1111", "+49 30 1234567; 030 1234567; 0049 30 1234567", "Best regards,\nLaura Smith", "Smith and Carter alone",
            "Меня зовут Анна Петрова. Петрова", "Mrs Carter and Mr John Smith"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    new = {r.doc_id: r.text for r in with_surrogates(docs, "key").collect()}
    smith = re.fullmatch(r"Mr (\w+), Mr\. (\1) and \((\1)\)", new[0])[1]
    digits = [re.sub(r"\D", "", x)[-10:] for x in new[1].split(";")]
    assert len(set(digits)) == 1 and digits[0] != "2125550134" and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}; \d{3}-\d{3}-\d{4}; \+1 \d{3}\.\d{3}\.\d{4}", new[1])
    low, high = new[2].split()
    assert low.upper().removesuffix(".COM") == high.removesuffix(".com").removesuffix(".COM") and low != "a.b@x.com"
    john, carter = re.fullmatch(r"([A-Z][a-z]+o) ([A-Z][a-z]+) left\. Then (?:\2)'s Carterfield", new[3]).groups()
    first, second = new[4].split(", ")
    assert first.replace(" ", "") == second.replace("-", "") and luhn(first) == 0
    assert re.fullmatch(r"\+49 (\d\d \d{7}); 0\1; 0049 \1", new[5])
    assert re.fullmatch(rf"Best regards,\n[A-Z][a-z]+a {smith}", new[6])
    assert new[7] == rows[7]
    assert re.fullmatch(r"Меня зовут [А-Я][а-я]+а ([А-Я][а-я]+)\. \1", new[8])
    assert new[9] == f"Mrs {carter} and Mr {john} {smith}" and len({smith, carter, john, "Smith", "Carter", "John"}) == 6
