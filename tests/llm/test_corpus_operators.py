"""Corpus operators against brute force, on odd texts and on generated documents."""

import hashlib
import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import (
    decontamination,
    licences,
    packing,
    personal_data,
    quality_rules,
    repeated_spans,
    similarity_join,
    token_files,
    unigram_counts,
)
from quarry.llm.tokens import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(params=["odd", "generated", "none"])
def documents(request, spark, sf001, odd_documents, no_documents):
    if request.param == "generated":
        return spark.read.parquet(f"{sf001}/documents.parquet").filter("doc_id < 250")
    return odd_documents if request.param == "odd" else no_documents


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def statistics(text):
    text = text or ""
    words, seen, copies = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)


def test_text_statistics(documents):
    want = Counter((i, *statistics(t)) for i, t in texts_of(documents))
    got = quality_rules.judge_documents(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, got.collect())) == want


def test_lines_that_a_host_repeats_deplete_documents_but_copies_do_not(spark):
    """Twenty unrelated texts share a notice; twenty copies of another text share all their lines."""
    words = lambda seed, n: " ".join(f"w{seed}x{k}" for k in range(n))
    notice = words("notice", 40)
    rows = [(k, f"{words(k, 160)}\n{notice}", "a") for k in range(20)]
    rows += [(100 + k, f"{words('copy', 70)}\n{words('copied', 30)} {k}", "a") for k in range(20)]
    rows.append((200, f"{notice}\n{words('short', 20)}", "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert [k for k, r in found.items() if not r.kept] == [200]
    assert {found[k].boilerplate_words for k in range(20)} == {40}
    cleaned = {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()}
    assert cleaned[3] == words(3, 160) and cleaned[105] == rows[25][1]


@pytest.mark.parametrize("own", [5, 10, 12, 13, 30, 60, 600])
def test_templates_of_several_lines_are_no_copies(spark, own):
    """Made-up pages with eight template lines of 15 words, some of them copies of one page, and near copies of another text."""
    words = lambda seed, n: " ".join(f"w{seed}x{k}" for k in range(n))
    template = [words(f"menu{k}", 15) for k in range(8)]
    rows = [(k, "\n".join([*template[:4], words(k if k < 60 else 0, own), *template[4:]]), "a") for k in range(150)]
    near = [[words(f"text{k}", 30) for k in range(10)] for _ in range(60)]
    for k, lines in enumerate(near):
        lines[k % 10] = lines[k % 10].replace("x7 ", f"x7y{k} ")
    rows += [(200 + k, "\n".join(lines), "a") for k, lines in enumerate(near)]
    found = {r.doc_id: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {found[k].boilerplate_words for k in range(150)} == {120}
    assert {found[k].kept for k in range(150)} == {own > 120}
    assert all(found[200 + k].kept and found[200 + k].boilerplate_words == 0 for k in range(60))


def test_frequent_lines_go_each_time_they_occur(spark):
    """Made-up threads whose button text follows every post; two rows have no id."""
    words = lambda seed, n: " ".join(f"w{seed}x{k}" for k in range(n))
    rows = [(k if k > 1 else None, f"{words(k, 60)}\nReply now\n{words(-k - 1, 20)}\n reply  NOW", "a") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.boilerplate_words, tuple(r.boilerplate)) for r in quality_rules.judge_documents(docs).collect()} == {(4, (1, 3))}
    assert {r.text for r in quality_rules.clean_documents(docs).collect()} == {f"{words(k, 60)}\n{words(-k - 1, 20)}" for k in range(20)}


def test_piece_counts_equal_the_tokenizers_library(documents):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = Tokenizer(models.Unigram(unigram_counts.read_vocabulary(path), unk_id=0, byte_fallback=True))
    split = pre_tokenizers.Split(Regex("[\x20\x09-\x0D]+"), "removed")
    library.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    want = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts_of(documents))
    assert Counter((r.doc_id, r.n_tokens) for r in unigram_counts.count_tokens(documents, path).collect()) == want


@pytest.mark.parametrize("segment", [repeated_spans.SEGMENT, 130])
def test_repeated_strings_are_removed_but_for_the_first(spark, segment):
    """Texts around the limit of 100 bytes, periodic ones, and copies with a byte inserted or changed."""
    rng = np.random.default_rng(7)
    base = "".join(rng.choice(list("abc "), 400))
    texts = ["x" * 99, "x" * 100, "x" * 101, "x" * 350, None, "", base, base[:150] + "é" + base[150:], base[50:149], base[50:150]]
    texts += ["it " * 200 + base[200:333] + "it " * 40, base[100:260] * 2, base[:201] + "Q" + base[202:]]
    seen, want = set(), Counter()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = True
            seen.add(data[at : at + 100])
        kept = bytes(b for b, c in zip(data, covered, strict=False) if not c)
        runs = int((covered[:-1] & ~np.r_[False, covered[:-2]]).sum()) if data else 0
        want[k, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_spans.remove_repeated_spans(docs, segment=segment)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()) == want


def test_repeated_strings_of_odd_texts(odd_documents, no_documents):
    found = repeated_spans.remove_repeated_spans(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r.n_removed for r in found if r.doc_id == 9} == {0}
    assert repeated_spans.remove_repeated_spans(no_documents).count() == 0


def test_similar_documents_equal_all_pairs(documents):
    size, percent = 3, 90
    sets = []
    for i, text in texts_of(documents):
        words = WORD.findall(lower(text))
        sets.append((i, {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(lambda: 1 << 60)
    for (i, _), g in zip(sets, group, strict=True):
        least[g] = min(least[g], i)
    want = Counter((i, len(x), least[g]) for (i, x), g in zip(sets, group, strict=True))
    assert Counter(map(tuple, similarity_join.similar_documents(documents, size, percent).collect())) == want


def test_token_files_return_the_ids_of_the_library(documents, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    files = token_files.write_token_files(documents, f"file://{tmp_path}", tokenizer_file(), end_id=2)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert [r.doc_id for r in got] == sorted(i for i, _ in texts_of(documents))
    ids = [(i, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in texts_of(documents)]
    assert Counter((r.doc_id, r.ids_crc32) for r in got) == Counter((i, zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)


def test_elias_fano_selects_every_range():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.cumsum(rng.integers(0, 900, 2000)), np.cumsum(rng.integers(0, 2, 700))):
        values = np.array(values, np.int64)
        stored = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
        for first, last in ((0, len(values)), (1, 2), (255, 258), (300, 1500)):
            assert stored.select(first, last).tolist() == values[first:last].tolist()


def test_contaminated_words_equal_a_plain_search(documents, spark, sf001):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect() + [(900, "lazy dog"), (901, None), (900, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = pattern.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    want = Counter()
    for i, text in texts_of(documents):
        words, hit, found = pattern.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= owners
        want[i, len(words), tuple(sorted(hit)), tuple(sorted(found))] += 1
    for limit in (1 << 20, 3000):
        got = decontamination.benchmark_hits(documents, benchmark, broadcast_bytes=limit).collect()
        assert Counter((r.doc_id, r.n_words, tuple(r.hit), tuple(r["items"])) for r in got) == want


#: Made-up addresses and numbers.
PERSONAL = "a@b.co_x@d.com @x.y a@b, q.b@c-d.e.f 1.2.3.4.5 1.2.3.999 x 4111 1111 1111 1111 x 4111111111111112 x +1 (268) 555-6289 +12"


def test_fixed_personal_data():
    found = [(kind, PERSONAL[a:b]) for kind, a, b in personal_data.fixed_spans(PERSONAL)]
    assert found == [
        ("email", "a@b.co"),
        ("email", "_x@d.com"),
        ("email", "q.b@c-d.e.f"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (268) 555-6289"),
    ]


def test_contexts_find_identifiers_without_a_known_form(spark):
    """Made-up texts: after 'contact number' stand known phone numbers and, in a few texts, an unknown form."""
    rows = [(k, f"please use contact number +1 (555) 010-{1000 + k} today") for k in range(30)]
    rows += [(100, "please use contact number +1-AB-77123 today"), (101, "version number 12345678 is out"), (102, None)]
    rows += [(103, "please use contact number AB-77123."), (104, "Please use contact number (DE89370400440532013000) now")]
    rows += [(200 + k, f"all of the a{k}@example.com") for k in range(9)] + [(300 + k, "all of the others") for k in range(9)] + [(400, "all of the model-T1000")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    learnt = {k: [rows_text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found[k].learnt.split(",") if s)] for k, rows_text in rows if rows_text}
    assert {k: v for k, v in learnt.items() if v} == {100: ["+1-AB-77123"], 103: ["AB-77123"], 104: ["DE89370400440532013000"]}
    assert len(found) == len(rows) and all(found[k].n_phone == 1 for k in range(30)) and found[101].learnt == ""
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert redacted[5] == "please use contact number [phone] today" and redacted[102] is None


def test_personal_data_of_odd_texts(documents):
    found = personal_data.find_personal_data(documents).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in texts_of(documents))


def test_rows_without_an_id_or_with_a_shared_one_are_documents_too(spark):
    """Made-up texts with addresses; the last two rows are copies of others."""
    text = lambda name: f"{name} {name}1 {name}2 wrote from {name}@example.com {name}3 {name}4"
    rows = [(None, text("ann")), (None, text("bob")), (7, text("cid")), (7, text("dot")), (8, text("eve")), (None, text("eve")), (9, text("cid"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = similarity_join.first_of_each_group(docs)
    assert Counter(map(tuple, first.collect())) == Counter(rows[:5])
    hidden = Counter((i, re.sub(r"\w+@example.com", "[email]", t)) for i, t in rows)
    assert Counter(map(tuple, personal_data.redact(docs).collect())) == hidden


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/x.py", "x"),
        ("a/b/c/y.py", "Licensed under the Apache License, Version 2.0."),
        ("a/b/COPYING.txt", "Licensed under CC BY-NC 4.0."),
        ("a/k.py", None),
        ("z.py", "no licence here"),
        (None, None),
    ]
    got = {r.path: (r.licence, r.origin) for r in licences.licence_of_files(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/b/x.py"] == ("CC-BY-NC-4.0", "a/b/") and got["a/k.py"] == ("MIT", "a/")
    assert got["a/b/c/y.py"] == ("Apache-2.0", "notice") and got["z.py"] == got[None] == (None, None)


def test_licences_of_linked_notices_headers_and_whole_files(spark):
    """Made-up files with wrapped notices; the licence files show their usual line breaks."""
    wrap = lambda text, before="": "\n".join(before + line for line in textwrap.wrap(text, 70))
    bsd = [licences._BSD, licences._BSD_END]
    gpl = [licences._GNU.format("General Public License", 3), licences._GNU_END.format("General Public License")]
    rows = [
        ("p/page.html", "<p>Text</p><p>Licensed under <a href='x'>CC BY 4.0</a></p>", "CC-BY-4.0"),
        ("g/LICENSE", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Preamble", "GPL-3.0-only"),
        ("g/x.c", "int x;", "GPL-3.0-only"),
        ("h/x.py", "\n#\n".join(wrap(part, "# ") for part in gpl) + "\n\nimport os\n" * 50, "GPL-3.0-or-later"),
        ("b/LICENSE", "Copyright (c) 2020, A. Writer\n\n" + "\n\n".join(map(wrap, bsd)), "BSD-2-Clause"),
        ("c/LICENSE", "Copyright (c) 2020, A. Writer\n\n" + "\n\n".join(map(wrap, [bsd[0], licences._BSD_THIRD, bsd[1]])), "BSD-3-Clause"),
        ("m/LICENSE", "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + wrap(licences._MIT) + "\n\n" + wrap(licences._MIT_END), "MIT"),
    ]
    files = spark.createDataFrame([r[:2] for r in rows], "path string, text string")
    assert {r.path: r.licence for r in licences.licence_of_files(files).collect()} == {path: licence for path, _, licence in rows}


def test_packing_places_every_id_once(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file())
    rows = packing.pack_documents(documents, tokenizer_file(), end_id=1, with_ids=True).collect()
    windows, placed = defaultdict(list), Counter()
    for r in rows:
        windows[r.sequence_id].append(r)
        placed.update((r.doc_id, r.start + k, t) for k, t in enumerate(np.frombuffer(r.ids, "<u4").tolist()))
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= packing.CAPACITY
    assert placed == Counter((i, k, t) for i, x in texts_of(documents) for k, t in enumerate([*library.encode(x or "", add_special_tokens=False).ids, 1]))


def test_differencing_balances_groups():
    sizes = np.random.default_rng(5).integers(1, 513, 400)
    groups = packing.balanced_groups(sizes, 50)
    sums = [int(sizes[g].sum()) for g in groups]
    assert sorted(k for g in groups for k in g) == list(range(400)) and max(sums) - min(sums) < 0.02 * np.mean(sums)
    assert all(sizes[g].sum() <= 2048 for g in packing.fitting_groups(sizes, 2048))


@pytest.mark.parametrize("length", [1, 400, 420, 470, 512])
def test_documents_of_one_length_leave_little_padding(length):
    sizes = np.full(packing.BLOCK, length)
    owner, parts, groups = packing.cut_to_fit(sizes, packing.CAPACITY, packing.PIECE)
    assert np.bincount(owner, parts).tolist() == sizes.tolist()
    assert sorted(k for g in groups for k in g) == list(range(len(parts)))
    assert all(parts[g].sum() <= packing.CAPACITY for g in groups)
    assert (len(groups) - 1) * packing.CAPACITY < 1.02 * sizes.sum()


def test_encoder_cuts_texts_only_where_tokens_end():
    from tokenizers import Tokenizer

    from quarry.llm.texts import Texts
    from quarry.llm.tokens import TextEncoder

    texts = [" a  b", "　 é   \tz", "don't  it's\n\n\nok...  ", "é \u0085 x  y", "a \n b\x1c c\x1d  d🙂 🙂", "x.,y 1.5,a", None]
    library, encoder = Tokenizer.from_file(tokenizer_file()), TextEncoder(tokenizer_file())
    ids, before = encoder(Texts(pa.array(texts, pa.string())))
    assert [ids[a:b].tolist() for a, b in zip(before[:-1], before[1:], strict=True)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
