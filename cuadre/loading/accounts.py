"""Assign engagements to accounts, with one surrogate key per professional and company."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.loading import lines
from cuadre.loading.sequences import SurrogateKeyRegistry
from cuadre.sources.inputs import Inputs
from cuadre.sources.schemas import INPUT_SCHEMAS
from cuadre.sources.warehouse import Warehouse

ACCOUNT_COLUMNS = "id_profesional bigint, cod_empresa bigint"


class ClientAccounts:
    """The accounts table and the engagements that reference it by ``account_id``.

    Accounts are always written first, so an interrupted load never leaves orphaned engagements.
    """

    def __init__(self, warehouse: Warehouse, start: int = 1, step: int = 1) -> None:
        name, key = "account_engagements", "account_id"
        self.accounts = SurrogateKeyRegistry(
            warehouse, "client_accounts", key, ACCOUNT_COLUMNS, start, step
        )
        self.engagements = warehouse.table(
            name, f"{key} bigint, {INPUT_SCHEMAS['asesoria']}"
        )
        self.quarantine = warehouse.table(f"{name}_quarantine", lines.REJECTED_COLUMNS)

    def book(self, engagements: DataFrame, change: str) -> None:
        """Create missing accounts and append the engagements. Idempotent for each ``change``."""
        if not self.engagements.includes(change):
            self.engagements.append(self.accounts.keyed(engagements), change=change)

    def take(self, raw_lines: DataFrame) -> None:
        """Load pending batches in order, appending valid lines and quarantining the rest."""
        pending_batches = lines.get_pending_batches(
            raw_lines, self.engagements.includes
        )
        for batch_id, batch_df in pending_batches.items():
            self.quarantine.append(lines.refused(batch_df), change=batch_id)
            self.book(
                lines.to_engagements(lines.select_valid_lines(batch_df)), batch_id
            )


def book_to_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 1,
    step: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign an account id to each engagement and valid incoming line, creating accounts as needed.

    Account ids are gapless and stable, so other systems can safely reference them.
    """
    inputs = Inputs(spark, data_dir)
    client_accounts = ClientAccounts(Warehouse(spark, output_dir), start, step)
    client_accounts.book(inputs.engagements, "opening")
    client_accounts.take(inputs.engagement_lines)
    return client_accounts.engagements.read()
