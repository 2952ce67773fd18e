import time

from adpulse.llm.personal_data import candidate_spans, find_personal_data, learn_spans, redact, strict_spans

from .helpers import documents, odd_texts

# Invented for the test; none of these belong to anyone.
KEY = 'token = "9f86d081884c7d659a2feaa0c55ad015"'


def test_strict_forms():
    found = lambda text: [(kind, text[a:b]) for a, kind, b in strict_spans(text)]
    assert found("é a.b@c.de@f.gh") == [(0, "a.b@c.de")]
    assert found("1.2.3.4.5.6.7.8 and 1.2.3.256") == [(1, "1.2.3.4"), (1, "5.6.7.8")]
    assert found("4111 1111-1111 1111, 4111111111111112") == [(2, "4111 1111-1111 1111")]
    assert found("call +1 (555) 010-9999.") == [(3, "+1 (555) 010-9999")]
    assert found("@" * 2000 + "1" * 20000) == []


def test_credentials_are_found_and_prose_is_left(spark):
    clean = "In 2024 we met 12 people on page 7 and paid 1,250.50 for 3 rooms."
    docs = documents(spark, [f"the {KEY} ends"] * 3 + [clean] * 3 + odd_texts())
    rows = find_personal_data(docs, learn_spans(docs)).orderBy("doc_id").collect()
    assert rows[0]["spans"] == "secret:13:45" and rows[0]["strict"] == ""
    assert all(r["spans"] == "" for r in rows[3:])


def test_redaction_keeps_the_rest(spark):
    docs = documents(spark, ["mail a@b.cd now", None, ""])
    assert [r["text"] for r in redact(docs, learn_spans(docs)).orderBy("doc_id").collect()] == ["mail <email> now", None, ""]


def _marked(spark, texts):
    """The accepted spans of each text, as ``(kind, value)``."""
    docs = documents(spark, texts)
    rows = find_personal_data(docs, learn_spans(docs)).orderBy("doc_id").collect()
    spans = [[s.split(":") for s in r["spans"].split(",") if s] for r in rows]
    assert [r["n_spans"] for r in rows] == [len(s) for s in spans]
    return [[(kind, text[int(a) : int(b)]) for kind, a, b in own] for text, own in zip(texts, spans, strict=True)]


def test_secrets_without_digits_persons_and_addresses(spark):
    # Invented for the test; none of these belong to anyone.
    private = [
        "then password: correcthorsebattery was set",
        "Contact: Maria Lindqvist, maria@mail.example",
        "the parcel went to address: 12 Alder Park Road today",
        "wohnhaft Lindenstraße 14 seit Mai",
    ]
    clean = ["Password: required, and the chapter: introduction", "A song that John Smith wrote about New York", "We walked 3 miles to the old road."]
    found = _marked(spark, private * 5 + clean * 5)
    assert found[:4] == [
        [("secret", "correcthorsebattery")],
        [("person", "Maria Lindqvist"), ("email", "maria@mail.example")],
        [("address", "12 Alder Park Road")],
        [("address", "Lindenstraße 14")],
    ]
    assert found[20:] == [[]] * 15


def test_work_grows_with_the_text():
    def seconds(copies):
        # Made-up mail addresses and keys, many in one text.
        text = "a@b.example key=ab12cd34ef56ab78 " * copies
        start = time.process_time()
        assert len(candidate_spans(text, strict_spans(text))) == copies
        return time.process_time() - start

    assert seconds(16000) < 12 * min(seconds(4000) for _ in range(3))


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert find_personal_data(docs, learn_spans(docs)).count() == 0
