import pyarrow.parquet as pq

from formguide.llm.cli import main
from tests.support import data_folder


def test_job_writes_result_and_side_outputs(spark, folder):
    source = data_folder("sf0.001")
    assert main(["exported_token_pieces", "--source", source, "--output", folder]) == 0
    pieces, matrices = (
        pq.read_table(f"{folder}/{name}")
        for name in ("exported_token_pieces", "token_matrices")
    )
    doc_ids = pq.read_table(f"{source}/documents.parquet")["doc_id"]
    assert set(pieces["doc_id"].to_pylist()) == set(doc_ids.to_pylist())
    assert set(pieces["matrix_id"].to_pylist()) == set(
        matrices["matrix_id"].to_pylist()
    )


def test_formats_every_conversation_turn(spark, folder):
    source = data_folder("sf0.001")
    assert main(["formatted_chats", "--source", source, "--output", folder]) == 0
    texts = pq.read_table(f"{folder}/formatted_chats")["formatted"].to_pylist()
    assert sum(text.count("</turn>") for text in texts) == len(
        pq.read_table(f"{source}/conversations.parquet")
    )


def test_missing_table_error_includes_table_name(spark, tmp_path, folder, capsys):
    assert main(["license_report", "--source", str(tmp_path), "--output", folder]) == 1
    assert "documents" in capsys.readouterr().err
