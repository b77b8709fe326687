import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rows import ODD, prose

from stratum.llm import packing

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.parametrize("length, windows", [(64, 3), (2048, 64)])
def test_packed_ids_are_those_of_the_tokenizer_library(spark, length, windows):
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    known.encode_special_tokens = True
    texts = [*ODD, "<|endoftext|>", *(prose(k, k % 90) for k in range(200))]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)], "doc_id bigint, text string, length int").repartition(3)
    rows = packing.packed(docs, f"{folder}/byte_bpe_50k.tiktoken", 1, length, windows).collect()
    expected = [[*known.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (len(ids), zlib.crc32(r.ids), len(expected[r.doc_id])) == (r.length, r.ids_crc32, r.doc_tokens)
        pieces[r.doc_id][r.start] = ids
        assert r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = r.length
    for k, ids in enumerate(expected):
        assert sum((pieces[k][at] for at in sorted(pieces[k])), []) == ids
    for parts in sequences.values():
        total = 0
        for at in sorted(parts):
            assert at == total
            total += parts[at]
        assert total <= length and total & (total - 1) == 0
    assert sum(sum(s.values()) == length for s in sequences.values()) >= sum(map(len, expected)) // length - 1


def test_repeated_rows_and_ids_without_a_value(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "same"), (7, "same")], "doc_id int, text string")
    rows = packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 1, with_ids=False)
    assert sorted(str(r.doc_id) for r in rows.where("start = 0").collect()) == ["7", "7", "None"]
    assert rows.where("ids IS NOT NULL").isEmpty()
    assert packing.packed(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 1).isEmpty()
