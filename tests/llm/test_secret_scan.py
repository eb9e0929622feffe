import hashlib
import re

from faretap.llm.secret_scan import RULES, document_secrets, find_spans, scan_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_sample_documents(spark, odd, texts):
    got = document_secrets(spark, odd).collect()
    assert len(got) == len(texts)
    for r in got:
        found = base_spans(texts[r["doc_id"]] or "")
        counts = [sum(f[2] == kind for f in found) for kind in ("assign", "access", "hex")]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == counts
        base = ",".join(f"{k}:{a}:{b}" for a, _, k, b in found)
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r["spans"].split(","))


# Made-up credentials.
KEY = "AKIA" + "Z9" * 8
TEXTS = [
    (1, f"é\U0001F600 {KEY} token=token:abcdefgh"), (2, None), (3, ""), (4, f"a {'ab12' * 7}"), (5, f"a {'ab12' * 7}"),
    (None, "PASSWORD = 'hunter22'"), (5, "api_key: short API_KEY:longenough"), (5, "api_key: short API_KEY:longenough"), (6, "ſecret=abcdefgh"),
]


def spans(findings):
    return sorted([(r["doc_id"], [(s["start"], s["rank"] - 1, s["kind"], s["end"]) for s in r["found"] or []]) for r in findings.collect()], key=repr)


def test_ledger_scans_only_what_is_new(spark):
    docs = spark.createDataFrame([(*t, "b", 0) for t in TEXTS], "doc_id long, text string, blob string, place int")
    findings, ledger = scan_documents(docs.limit(4), rules=RULES[:2])
    assert ledger.count() == 3 * 2
    findings, whole = scan_documents(docs, ledger, RULES[:3])
    assert spans(findings) == sorted([(i, base_spans(t or "")) for i, t in TEXTS], key=repr)
    blobs = len({t or "" for _, t in TEXTS})
    assert whole.count() == whole.select("blob", "rule").distinct().count() == blobs * 3


def test_long_credentials_in_urls():
    """Made-up credentials of any length; texts full of near misses take linear time."""
    for user, password in (("me", "abcd"), ("u" * 300, "x.y-" * 500)):
        text = f"see https://{user}:{password}@host/path"
        assert find_spans(text, RULES[4]) == [(9, text.index("@") + 1)]
    assert find_spans("://a:" + "b" * 1_000_000 + " ://" + "c" * 1_000_000 + "://a:b:" * 100_000, RULES[4]) == []


def test_empty_table(spark):
    findings, ledger = scan_documents(spark.createDataFrame([], "doc_id long, text string"))
    assert findings.collect() == [] and ledger.collect() == []
