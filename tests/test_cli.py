import pytest

from tests.support.deliveries import (
    customer,
    line,
    order,
    product,
    shop,
    write_drop,
    write_tables,
)
from tests.support.results import rows
from tillhouse.cli import main


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run(*args: str):
        output_path = str(tmp_path_factory.mktemp("result") / "table")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run


@pytest.mark.slow
def test_load_options_persist_across_runs(tmp_path, result_of, caplog):
    warehouse = str(tmp_path / "warehouse")
    duplicates = [customer(number, customer_name="Mariano Gil") for number in (1, 2)]
    first = write_drop(
        tmp_path / "first", *duplicates, product(1, unit="kg"), order(1), line(1)
    )
    sale = [order(2, customer_id=2), line(2, order_id=2, quantity="0.93")]
    second = write_drop(tmp_path / "second", product(2), shop(1), *sale)
    flags = ["--full-catalog-units", "--carry-merges", "--gender-by-first-name"]
    assert (
        main(
            [
                "load",
                warehouse,
                first,
                "--type",
                "f",
                "--run-time",
                "2024-01-10",
                *flags,
            ]
        )
        == 0
    )
    assert main(["load", warehouse, second, "--type", "i"]) == 0
    assert "1 stored tickets absent" in caplog.text
    assert main(["repair", warehouse]) == 0

    sql = """SELECT nro_ticket, string(cantidad_vendida) AS sold, id_cliente_bk, genero, sk_sucursal
             FROM fact_venta JOIN dim_cliente USING (sk_cliente)"""
    expected = [(1, "1.00", "C1", "Masculino", 1), (2, "0.93", "C1", "Masculino", 1)]
    assert rows(result_of("sql", warehouse, sql)) == expected


@pytest.mark.slow
def test_check_fails_on_constraint_violation(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    assert (
        main(
            ["catch-up", warehouse, write_tables(tmp_path / "in", [shop(1, city=None)])]
        )
        == 0
    )
    assert main(["check", warehouse]) == 1
    assert "ciudad_sucursal" in capsys.readouterr().out


def test_queries_and_streams_run_on_staged_tables(tmp_path, result_of):
    staged = write_tables(tmp_path / "in", [product(1)])
    location = str(tmp_path / "tables")
    assert rows(result_of("query", staged, "clean_products"), "sku") == [("P1",)]
    assert main(["stream", location, staged, "products"]) == 0
    assert rows(result_of("sql", location, "SELECT sku FROM current_products")) == [
        ("P1",)
    ]


def test_failed_precondition_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        main(["load", str(tmp_path / "warehouse"), str(tmp_path), "--type", "i"]) == 1
    )
    assert main(["check", str(tmp_path / "warehouse")]) == 1
    assert "needs an initial load first" in caplog.text and "no tables" in caplog.text
