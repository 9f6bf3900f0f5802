from random import Random

import numpy as np
import pytest

from backhaul.llm.token_counts import count_tokens, list_token_files
from tests.llm.corpora import to_multiset, make_df, with_conflicting_columns

# Encoded as 16-bit ids, 0x0700 followed by 0x0001 contains the separator's bytes at an unaligned offset.
SEPARATOR = 0x0107
OTHERS = (0x0700, 0x0001, 0, 65535)


def split(file_name, ids):
    ends = [position for position, token in enumerate(ids) if token == SEPARATOR]
    ends += [len(ids)] if ids and ids[-1] != SEPARATOR else []
    starts = [0, *(end + 1 for end in ends)]
    return [
        (file_name, doc_index, start, end - start, end < len(ids))
        for doc_index, (start, end) in enumerate(zip(starts, ends))
    ]


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "hadoop_only"),
    [("<u2", 3, False), (">u4", 64, False), ("<u2", 2**22, False), ("<u2", 64, True)],
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_tokens, hadoop_only
):
    rng = Random(10)
    lengths = [0, 0, 1, 2, 3, 7000, *(rng.randrange(40) for _ in range(200))]
    tokens_by_file = {
        "whole": [
            token
            for length in lengths
            for token in (*rng.choices(OTHERS, k=length), SEPARATOR)
        ],
        "cut": [1, SEPARATOR, *rng.choices(OTHERS, k=100)],
        "unseparated": [5] * 9,
        "separators": [SEPARATOR] * 6,
        "empty": [],
    }
    data_dir = tmp_path / "with space"
    data_dir.mkdir()
    for name, ids in tokens_by_file.items():
        (data_dir / f"{name}.bin").write_bytes(
            np.array(ids, dtype).tobytes() + b"\x07" * (name == "cut")
        )
    if hadoop_only:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.tokens.link./data", tmp_path.as_uri()
        )
    files_df = list_token_files(
        spark, "viewfs://tokens/data" if hadoop_only else str(tmp_path)
    )
    invalid_df = make_df(
        [(None, 8), ("file:/nowhere.bin", None)], "path string, length long"
    )
    actual = count_tokens(
        with_conflicting_columns(files_df.union(files_df).union(invalid_df)),
        SEPARATOR,
        dtype,
        block_tokens,
    ).collect()
    assert to_multiset(
        (row.path.rpartition("/")[2].removesuffix(".bin"), *row[1:]) for row in actual
    ) == to_multiset(
        row for name, ids in tokens_by_file.items() for row in split(name, ids)
    )


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).isEmpty()
