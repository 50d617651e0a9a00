from __future__ import annotations

import io
import json
import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tarn.errors import JobFailed
from tarn.llm import jobs
from tarn.llm.fragments import read_tokenizer_file
from tarn.llm.seekable import TokenFile
from tarn.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    rows_of,
    small_batches,
    read_texts,
)


def get_expected_token_ids(texts, end_id=2, tokenizer_path=jobs.BYTE_TOKENIZER):
    encode = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_path)).encode
    return [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for text in texts
    ]


def test_round_trip_job_matches_reference_tokenizer(spark, data_root):
    token_ids = get_expected_token_ids(read_texts(data_root / "sf0.01"))
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (i, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for i, ids in enumerate(token_ids)
    ]
    assert (
        sorted(jobs.token_file_round_trip(spark, str(data_root / "sf0.01")).collect())
        == expected
    )


def test_token_ids_match_whole_text_encoding(spark, tmp_path):
    rng = random.Random(7)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "It",
        "'s",
        "'",
        ".",
        ",",
        "!",
        "7",
        "é",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
    ]
    parts += ["\x1c", "😀", "<|endoftext|>", "<", "“"]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 100_000), *random_texts]
    output_dir = str(tmp_path / "some tokens")
    write_token_files(
        make_documents_df(spark, texts),
        output_dir,
        jobs.BYTE_TOKENIZER,
        end_id=2,
        text_bytes_per_file=300_000,
    )
    assert collect_column(
        read_token_files(spark, output_dir), "ids"
    ) == get_expected_token_ids(texts)


def test_supports_prefix_space_tokenizer_and_ids_above_uint16(spark, tmp_path):
    config = json.loads(read_tokenizer_file(jobs.BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = ["one, two.\nthree", *EDGE_CASE_TEXTS]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, texts),
        output_dir,
        tmp_path / "prefixed.json",
        end_id=70_000,
    )
    assert collect_column(
        read_token_files(spark, output_dir), "ids"
    ) == get_expected_token_ids(texts, 70_000, tmp_path / "prefixed.json")


def test_encodes_multibyte_added_token_at_correct_position(spark, tmp_path):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(jobs.BYTE_TOKENIZER))
    tokenizer.add_tokens(["漢字"])
    tokenizer.save(str(tmp_path / "wide.json"))
    texts = ["one漢字 two three", "three two 漢字 one"]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, texts), output_dir, tmp_path / "wide.json", end_id=2
    )
    assert collect_column(
        read_token_files(spark, output_dir), "ids"
    ) == get_expected_token_ids(texts, 2, tmp_path / "wide.json")


def test_sorts_null_ids_first_and_breaks_ties_by_text(spark, tmp_path):
    rows = [(None, None), (None, "z"), (-3, ""), (5, "a"), (5, "a"), (5, "b c")]
    output_dir = str(tmp_path / "tokens")
    documents = rows_of(spark, rows[::-1]).selectExpr("*", "'x' AS ids", "1 AS start")
    write_token_files(documents, output_dir, jobs.BYTE_TOKENIZER, end_id=2)
    actual = (
        read_token_files(spark, output_dir)
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    assert actual == list(
        zip(
            (doc_id for doc_id, _ in rows),
            get_expected_token_ids(text for _, text in rows),
        )
    )
    with pytest.raises(JobFailed):
        write_token_files(documents, output_dir, jobs.BYTE_TOKENIZER, end_id=2)


def test_distributes_skewed_doc_id_across_files(spark, tmp_path):
    texts = [generate_text(random.Random(seed), 20) for seed in range(300)]
    output_dir = str(tmp_path / "tokens")
    documents = rows_of(spark, [(7, text) for text in texts])
    write_token_files(
        documents, output_dir, jobs.BYTE_TOKENIZER, end_id=2, text_bytes_per_file=10_000
    )
    assert (
        max(
            file.documents
            for file in spark.read.parquet(f"{output_dir}/manifest").collect()
        )
        < 100
    )
    assert sorted(
        row.ids for row in read_token_files(spark, output_dir, [7]).collect()
    ) == sorted(get_expected_token_ids(texts))


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "tokens"),
        jobs.BYTE_TOKENIZER,
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_reads_and_validates_only_frames_of_requested_documents(spark, tmp_path):
    texts = [generate_text(random.Random(seed), 60) for seed in range(50)]
    output_dir = tmp_path / "tokens"
    with small_batches(spark):
        write_token_files(
            make_documents_df(spark, texts),
            str(output_dir),
            jobs.BYTE_TOKENIZER,
            end_id=2,
            frame_bytes=1000,
        )
    (file,), ids = output_dir.glob("*.zst"), get_expected_token_ids(texts)
    content = bytearray(file.read_bytes())
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bytes(content), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == list(chain(*ids))

    # Corrupt one bit of the first frame and simulate a partial file left by a lost task.
    content[40] ^= 1
    file.write_bytes(content)
    (output_dir / "tokens-000000-lost.zst").write_bytes(content[:99])
    assert collect_column(
        read_token_files(spark, str(output_dir), [49, 20, 999]), "ids"
    ) == [ids[20], ids[49]]
    assert read_token_files(spark, str(output_dir), []).collect() == []
    with pytest.raises(PythonException, match="frame 0 of the token file is damaged"):
        read_token_files(spark, str(output_dir), [0]).collect()
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(io.BytesIO(content[:-1]))
