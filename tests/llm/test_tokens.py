import base64
import hashlib
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import DOCS, ODD
from tidemark.llm import bpe, token_store
from tidemark.llm.chunks import ChunkEncoder, split_chunks

TRICKY = ["", " ", "  ", "a  b", " \n a", "a \n\nb", "it's 12 o'clock's", "tab\t x  y　z ", "été 世界\U0001f600!!", "a" * 5_000,
          "abcdefghij" * 300, "x \x1c y", "\r\n \r\n", " lead", "trail ", "1234567890" * 30, "<|endoftext|> as text"]


def own_tiktoken(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(n=300):
    rng = np.random.default_rng(3)
    signs = list("aabcdeth  \n\t'.,12éß世 ")
    return ["".join(rng.choice(signs, rng.integers(0, 80))) for _ in range(n)]


def test_chunks_join_to_the_text():
    for text in TRICKY + random_texts():
        assert " ".join(split_chunks(text)) == text


def test_bpe_equals_tiktoken_and_decodes(vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    own = own_tiktoken(path)
    with open(path, "rb") as file:
        coder = bpe.byte_pairs(file.read())
    texts = TRICKY + random_texts()
    ids = coder.encode(texts)
    for text, found in zip(texts, ids):
        assert np.frombuffer(found, "<i4").tolist() == own.encode_ordinary(text), text[:50]
    assert coder.decode(ids) == [t.encode() for t in texts]


def test_bpe_columns_on_odd_rows(documents, vocabulary, spark):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    docs = documents(ODD)
    rows = docs.select("text", bpe.round_trip(docs, path, keep_ids=True).alias("d"), bpe.encoded(docs, path).alias("ids")).collect()
    own = own_tiktoken(path)
    assert len(rows) == len(ODD)
    for r in rows:
        ids = own.encode_ordinary(r.text or "")
        assert r.ids == r.d.token_ids == ids and r.d.n_tokens == len(ids)
        assert r.d.ids_sha256 == hashlib.sha256(np.array(ids, "<i4").tobytes()).hexdigest()
        assert r.d.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    coded = docs.select("text", bpe.encoded(docs, path).alias("token_ids"))
    assert all(r.back.decode() == (r.text or "") for r in coded.select("text", bpe.decoded(coded, path).alias("back")).collect())
    assert spark.createDataFrame([], DOCS).select(bpe.encoded(docs, path)).count() == 0


def test_stored_tokens_equal_the_tokenizer_in_document_order(documents, vocabulary, scratch, spark):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = TRICKY + random_texts(100)
    rows = [((i * 37) % 1009, t, "en", "a") for i, t in enumerate(texts)]
    token_store.write_tokens(documents(rows), f"{scratch}/tokens", path, end_id=2)
    stored = token_store.read_tokens(spark, f"{scratch}/tokens")
    index = {r.doc_id: r for r in token_store.token_index(stored).collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        found = index[doc_id]
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text[:50]
        start += len(ids)
    assert stored.where("doc_id = 37").select(F.size("ids")).first()[0] == index[37].n_tokens


def test_token_store_on_odd_and_empty_tables(documents, vocabulary, scratch, spark):
    path = vocabulary("byte_bpe_50k.json")
    token_store.write_tokens(documents(ODD), f"{scratch}/odd", path, end_id=2)
    index = token_store.token_index(token_store.read_tokens(spark, f"{scratch}/odd")).orderBy("start").collect()
    assert len(index) == len(ODD)
    assert [r.start for r in index] == np.cumsum([0, *(r.n_tokens for r in index[:-1])]).tolist()
    token_store.write_tokens(spark.createDataFrame([], DOCS), f"{scratch}/none", path)
    assert token_store.token_index(token_store.read_tokens(spark, f"{scratch}/none")).count() == 0


def test_chunks_of_a_text_are_no_objects_each():
    """With an object for each of the 500,000 words it takes 70 MB."""
    encoder = ChunkEncoder(lambda chunks, joinable: [c.encode() for c in chunks])
    words = [f"w{i % 1000}" for i in range(500_000)]
    text = " ".join(words)
    del words
    tracemalloc.start()
    encoded = encoder([text, "", " a  b ", "\n c"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert encoded == [text.encode(), b"", b" a  b ", b"\n c"]
    assert peak < 45 << 20


def test_known_chunks_are_read_faster_than_scalars():
    """Making an Arrow scalar of each different chunk alone takes longer than the whole lot should."""
    encoder = ChunkEncoder(lambda chunks, joinable: [c.encode() for c in chunks])
    words = [f"w{i}" for i in range(200_000)]
    text, column = " ".join(words), pa.array(words)
    assert encoder([text]) == [text.encode()]

    def seconds(run):
        times = []
        for _ in range(5):
            start = time.process_time()
            run()
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(lambda: encoder([text])) < seconds(column.to_pylist)
