"""Every corpus job and the pipeline on a small made-up folder, against plain versions of what they return."""

import hashlib
import itertools
import os
import re
import zlib

import pytest
import sentencepiece

import corpus_pipeline
from formcast.llm import queries

PROSE = [" ".join(f"{a}{b}" for b in "bcdfg" for a in ("ra", "ti", "no", "me", "lu", "so")) + f" end {i}" for i in range(3)]
SHARED = " ".join(f"p{i}" for i in range(60))
# Addresses, numbers and secrets are made up for the tests.
PRIVATE = "mail é a.b@c.example.com, b@x or 10.0.0.1 and 999.1.1.1 card 4111 1111 1111 1111 call +1 (415) 555-0100 now"
SECRETS = 'é Token = "abcdefgh12" password:short api-key: AKIAABCDEFGHIJKLMN0 ' + "0123456789abcdef" * 3
LINES = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) + "." for i in range(12))
TEXTS = [
    None, "", " \n\t", "one", "One", "a b c d e", "A B c d e", "a b c d f", *PROSE, PRIVATE, SECRETS, "x" * 50_000, "a b " * 3000,
    " ".join(f"a{i}" for i in range(80)) + f" {SHARED} end", SHARED + " " + " ".join(f"b{i}" for i in range(90)),
    LINES, LINES, LINES + "\nHome | News | Mail\nHome | News | Mail", "### $$$ " * 100, "𝄞 ünï <|endoftext|> <P>",
]
DOCS = [(3 * i + 1, text) for i, text in enumerate(TEXTS)]
BY_ID = {i: t or "" for i, t in DOCS}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    # Labelled texts made up for the tests: ids from 1000 on.
    good = [(1000 + i, f"{LINES} {i}", 1, 0) for i in range(60)]
    bad = [(2000 + i, "\n".join(f"zorg {i} $$$ %%%" for _ in range(20)), 0, 1) for i in range(60)]
    rows = [*DOCS, *((i, t) for i, t, *_ in good + bad)]
    table = [(i, t, "en", "web", len(t or ""), None) for i, t in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, spans string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, q, t) for i, _, q, t in good + bad], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def run(spark, folder):
    def rows(job):
        found = job(spark, folder).collect()
        assert len({r.doc_id for r in found}) >= len(DOCS) + 120
        return {r.doc_id: r for r in found if r.doc_id < 1000}

    return rows


def test_near_duplicates(run):
    sets = {}
    for i, text in BY_ID.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[i] = {tuple(words[j : j + 2]) for j in range(len(words) - 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in run(queries.near_duplicate_groups).items() if r.component_id < 1000} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def base_spans(text, patterns):
    spans = [(m.start(), k, m.end()) for k, (_, pattern, passes) in enumerate(patterns) for m in re.finditer(pattern, text) if passes(m)]
    return ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(spans)), [sum(1 for s in spans if s[1] == k) for k in range(len(patterns))]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]
SECRET = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


@pytest.mark.parametrize(("job", "patterns"), [(queries.personal_data, PERSONAL), (queries.secret_spans, SECRET)])
def test_spans(run, job, patterns):
    for i, r in run(job).items():
        spans, counts = base_spans(BY_ID[i], patterns)
        assert ([r[f"n_{name}"] for name, *_ in patterns], r.base_sha256) == (counts, sha(spans))
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))


@pytest.mark.parametrize(("job", "parts", "part"), [(queries.toxicity_scores, 3, 1), (queries.line_quality_scores, 4, 2)])
def test_scores(spark, folder, job, parts, part):
    rows = job(spark, folder).collect()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    wanted = 2000 if job is queries.toxicity_scores else 1000
    held_out = [r for r in rows if r.held_out and r.doc_id >= 1000]
    assert held_out and all(r.predicted == (r.doc_id // 1000 * 1000 == wanted) for r in held_out)


def test_piece_encoding(run):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in run(queries.piece_encoding).items():
        ids = library.encode(BY_ID[i])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_fingerprints(run):
    found = run(queries.merkle_fingerprints)
    order = sorted(BY_ID)
    for i, after in itertools.pairwise(order):
        text, r = BY_ID[i], found[i]
        n = len(text) // 2
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(text[: len(text) - n] + BY_ID[after][:n]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == found[after].fingerprint) == (text == BY_ID[after])
        assert r.near_next == 1 or text != BY_ID[after]


def test_quality_counts(run):
    for i, r in run(queries.line_cleaning).items():
        text = BY_ID[i]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        seen = {w for w in set(windows) if len(windows) < 2000 and windows.count(w) > 1} if len(windows) < 2000 else set(windows)
        repeated = len({j + k for j, w in enumerate(windows) if w in seen for k in range(3)})
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r.base_failed and r.kept)


def test_packing(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and {r.doc_id for r in rows} >= set(BY_ID)


def test_all_jobs_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    jobs = ("near_duplicate_groups packed_sequences personal_data toxicity_scores piece_encoding secret_spans merkle_fingerprints line_cleaning"
            " repeated_passages line_quality_scores centroid_clusters page_texts fill_in_middle_texts").split()
    for job in (*(getattr(queries, name) for name in jobs), corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0
