"""Tokenization, packing, language, toxicity, page text and licenses on small made-up rows."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tremora.llm import byte_bpe, encoded_parts, license_scan, token_counts
from tremora.llm.language_id import identify_language
from tremora.llm.packing import pack_documents
from tremora.llm.page_text import extract_main_text, main_text
from tremora.llm.toxicity import score_toxicity

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.filterwarnings("ignore")

# Made up for the tests: odd spacing, split characters, long runs, special strings.
TEXTS = [None, "", " ", "Hello  wörld,\n\n it's  5's", "日本語 é é 🙂🙂", "a" * 5000, "x " * 9000, "<s> <|endoftext|> DON'T\t\r\n", "same", "same"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    words = ["the", "The", " ", "\n", "über", "naïve", "12", "!?", "'s", "word,", "\x1c"]
    texts = TEXTS + ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 3000))) for _ in range(20)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_byte_bpe_matches_tiktoken_and_decodes(documents):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(open(path).read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(documents.withColumn("original", F.col("text")), "text", path, offsets=True)
    for row in byte_bpe.decode_ids(encoded, "ids", path).collect():
        text = row.original or ""
        assert row.ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert len(row.starts) == len(row.ids) and row.starts == sorted(row.starts)


def test_token_counts_match_whole_texts(documents):
    path = f"{FOLDER}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = token_counts.count_tokens(documents.withColumn("original", F.col("text")), "text", path, chunk=300, overlap=8)
    for row in counted.collect():
        assert row.n_tokens == len(model.encode(row.original or ""))
        assert row.n_bytes == len((row.original or "").encode())


def test_blocks_of_texts_look_up_each_distinct_part_once(monkeypatch):
    monkeypatch.setattr(encoded_parts, "MOST_PARTS", 3)  # the store starts anew between the blocks

    class Store(encoded_parts.EncodedParts):
        looked_up = 0

        def __getitem__(self, part):
            self.looked_up += 1
            return super().__getitem__(part)

    store = Store(lambda parts: [part.encode("utf-32-le") for part in parts])
    for texts, distinct in ([["never", "skip"], ["ab", "", "ab", "c"], [], ["c"] * 9], 3), ([["ab"], ["d", "é"], ["ab", "d"]], 3):
        ids, bounds = store.flat_ids(pa.array(texts)[1:])
        assert [ids[a:b].tobytes().decode("utf-32-le") for a, b in zip(bounds, bounds[1:])] == ["".join(text) for text in texts[1:]]
        assert store.looked_up == distinct
        store.looked_up = 0


def test_packing_places_every_token_once(documents):
    path, capacity = f"{FOLDER}/word_bpe_49k.json", 256
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(documents, "doc_id", "text", path, end_id=1, capacity=capacity).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc in documents.collect():
        n = len(tokenizer.encode(doc.text or "", add_special_tokens=False).ids) + 1
        end = 0
        for piece in sorted(pieces[doc.doc_id], key=lambda p: p.start):
            assert piece.start == end and piece.doc_tokens == n
            end += piece.length
        assert end == n
    for rows in sequences.values():
        end = 0
        for piece in sorted(rows, key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= capacity


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": "luma tiro besa nolu kari".split(), "bb": "strokh grund vemt ploch drang".split()}  # invented languages
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang if i % 2 else None) for i, lang in enumerate(["aa", "bb", "bb", "aa"] * 10)]
    truth = ["aa", "bb", "bb", "aa"] * 10
    odd = [(100, None, "aa"), (101, "12 !?", None), (102, "", None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"), "doc_id", "text", "lang", F.lit(True)).collect()}
    assert [found[i].lang_pred for i in range(40)] == truth
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_from_positives_and_unlabelled(spark):
    rng = random.Random(2)
    clean = "river stone walk green morning letter paper cloud quiet garden".split()
    bad = lambda i: i % 5 == 0
    # "grumpf" stands for a toxic word, made up for the test.
    texts = [" ".join(rng.choices(clean, k=20) + ["grumpf"] * bad(i)) for i in range(300)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 if bad(i) else None) for i in range(200)], "doc_id long, toxic int").fillna({"toxic": 0})
    score = {r.doc_id: r.score for r in score_toxicity(documents, "doc_id", "text", labels).collect()}
    held = range(200, 300)
    assert min(score[i] for i in held if bad(i)) > 0.3 > max(score[i] for i in held if not bad(i))
    assert score[900] == score[901] < 0.3
    none = score_toxicity(documents, "doc_id", "text", labels.limit(0)).collect()
    assert len(none) == 302


def test_main_text_leaves_out_the_frame(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies, ok?</div>"
        "<div id=main><h1>A &amp; B</h1><p>First,\n  long   paragraph<br>here, with text.<p>Second <a href=x>link</a>, and more text."
        "<script>var a = '<p>no</p>'</script></div><div class='comments'><p>Nice, great, super!</p></div><footer>&copy; me</footer></body></html>"
    )
    want = "A & B\nFirst, long paragraph here, with text.\nSecond link, and more text."
    assert main_text(page) == want
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "y"), (3, "", None), (4, "<p", None)], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in extract_main_text(rows, "html").collect()} == {1: want, 2: "", 3: "", 4: "<p"}


@pytest.mark.parametrize(
    "wrapper",
    [
        "div class='content has-sidebar'",
        "div class='content-area no-sidebar'",
        "div class='hentry comments-open'",
        "div class='elementor-widget elementor-widget-theme-post-content'",
        "div class=widget",
        "form id=page",
    ],
)
def test_main_text_inside_wrappers(wrapper):
    text = "The river rose in spring, and the bridge was closed for a week."
    frame = "<nav><a href='/'>Home</a></nav><div class='site-footer'><p>All rights reserved.</p></div><div id=cookie-notice>We use cookies.</div>"
    assert main_text(f"<body><{wrapper}><p>{text}</p><p>{text}</p>{frame}</{wrapper.split()[0]}></body>") == f"{text}\n{text}"


@pytest.mark.parametrize("inner", ["", "<div>"])
def test_main_text_keeps_short_sections(inner):
    end = inner.replace("<", "</")
    long, short = "The river rose in spring, and the bridge, an old one, was closed for a week.", "It is open again."
    links = "<div><h4>More</h4><ul><li><a href=a>Another story</a><li><a href=b>One more story</a></ul></div>"
    page = f"<body><main><section>{inner}{f'<p>{long}</p>' * 10}{end}</section><section>{inner}<p>{short}</p>{end}</section>{links}</main></body>"
    assert main_text(page) == "\n".join([long] * 10 + [short])


def test_licenses_by_name_and_wording(spark):
    gpl = license_scan.TEMPLATES["gpl"][0]
    texts = ["Under the MIT License. under the mit license", f"x y z {gpl.replace('redistribute it', 'share it')} end", "free software", None, "CC-BY-NC"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].labels) == (8, 2, 0, 4, "mit")
    assert (rows[1].base_labels, rows[1].labels) == ("", "gpl")
    assert (rows[2].labels, rows[3].n_words, rows[3].first_word) == ("", 0, None)
    assert rows[4].base_labels == "cc-by-nc"


def test_licenses_of_a_text_shorter_than_the_phrases(spark):
    only = spark.createDataFrame([(1, "apache license")], "doc_id long, text string").coalesce(1)
    row = license_scan.scan_licenses(only, "doc_id", "text").first()
    assert (row.n_words, row.n_base, row.first_word, row.labels) == (2, 0, None, "")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_language(empty, "doc_id", "text", "lang", F.lit(True)).count() == 0
    assert license_scan.scan_licenses(empty, "doc_id", "text").count() == 0
    assert pack_documents(empty, "doc_id", "text", f"{FOLDER}/word_bpe_49k.json", end_id=1).count() == 0
    assert score_toxicity(empty, "doc_id", "text", spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
