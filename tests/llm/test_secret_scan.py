"""Accuracy of the secret scanner on findings that it wasn't trained on."""

import hashlib

from reachkit.llm.secret_scan import candidates, scan


# All credentials below are made up for the test.
def made(i):
    digest = hashlib.sha1(str(i).encode()).hexdigest()
    kind = i % 4
    if kind == 0:
        return f'set the token = "{digest}" in the file', digest, True
    if kind == 1:
        return f"fixed in commit {digest}, thanks", digest, False
    if kind == 2:
        return f'token = "your-token-goes-here-{i:04}" as above', f"your-token-goes-here-{i:04}", False
    return f"password: {digest[:10].upper()}x{digest[10:24]} until monday", f"{digest[:10].upper()}x{digest[10:24]}", True


def test_held_out_findings(spark):
    rows = [(i, *made(i)) for i in range(800)]
    docs = spark.createDataFrame([(i, text, f"src{i % 3}", "clash") for i, text, _, _ in rows] + [(900, None, None, ""), (901, "", "a", "")],
                                 "doc_id long, text string, source string, value string")
    labels = spark.createDataFrame([(i, v, s) for i, _, v, s in rows if i < 400] + [(1, None, None)], "doc_id long, value string, is_secret boolean")
    got = {r.doc_id: r for r in scan(docs, labels).collect()}
    assert sorted(got) == list(range(800))
    assert all(got[i].value == value for i, _, value, _ in rows)
    right = sum(got[i].is_secret == secret for i, _, _, secret in rows if i >= 400)
    assert right >= 390
    assert scan(docs, labels.limit(0)).count() == 800


def test_values_inside_words(spark):
    # All credentials below are made up for the test.
    digest = hashlib.sha1(b"made up").hexdigest()
    forms = [(f'token="{digest}"', digest), (f"token={digest}", digest), (f'{{"api_key":"{digest}","user":"me"}}', digest),
             (f"key:{digest}", digest), (f"https://u:{digest}@host/path", digest), (f"https://host/get?id=7&token={digest}&x=1", digest),
             (f"https://host/hooks/{digest}", digest), (f"call('{digest}')", digest), (f"[{digest}]", digest), (f"see {digest}.", digest),
             ("secret=QUJDREVGR0hJSktMTU5PUA12==", "QUJDREVGR0hJSktMTU5PUA12=="), ("password: hunter2", "hunter2"),
             ("password = 'p@ss,w0rd!'", "p@ss,w0rd!"), ('{"password": "abc#12"}', "abc#12"), ("DB_PASSWORD=s3cr&t", "s3cr&t"),
             ("login --password hunter2 now", "hunter2"), ("redis://:s3cret@host:6379/0", "s3cret"), ("user=me&password=s3cret&x=1", "s3cret"),
             ("password: correcthorse, then go", "correcthorse")]
    docs = spark.createDataFrame([(i, text, "a") for i, (text, _) in enumerate(forms)], "doc_id long, text string, source string")
    got = {}
    for r in candidates(docs).collect():
        got.setdefault(r.doc_id, []).append(r.value)
    assert got == {i: [value] for i, (_, value) in enumerate(forms)}


def test_held_out_findings_inside_words(spark):
    # All credentials below are made up for the test.
    rows = []
    for i in range(800):
        digest = hashlib.sha1(f"inside {i}".encode()).hexdigest()
        form, secret = [('token="{}"', True), ('{{"api_key":"{}"}}', True), ("https://u:{}@host", True), ("commit={}", False),
                        ("sha1:{}", False)][i % 5]
        rows.append((i, f"with {form.format(digest)} here", digest, secret))
    docs = spark.createDataFrame([(i, text, "a") for i, text, _, _ in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, v, s) for i, _, v, s in rows if i < 400], "doc_id long, value string, is_secret boolean")
    got = {(r.doc_id, r.value): r.is_secret for r in scan(docs, labels).collect()}
    assert sum(got[i, value] == secret for i, _, value, secret in rows if i >= 400) >= 390
