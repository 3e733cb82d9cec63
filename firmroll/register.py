"""The register of legal entities as a set of DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from firmroll import schemas


@dataclass(frozen=True)
class Register:
    """Organizations, their identifier, name, address and activity history, and sector codes."""

    organizations: DataFrame
    identifier_entries: DataFrame
    name_entries: DataFrame
    address_entries: DataFrame
    activity_entries: DataFrame
    activity_codes: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.REGISTER_SCHEMAS}

    def histories(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.ENTRY_TABLES}

    def narrow(
        self,
        filter_organizations: Callable[[DataFrame], DataFrame],
        filter_entries: Callable[[DataFrame], DataFrame],
    ) -> "Register":
        """Apply one filter to the organizations and another to all four history tables."""
        histories = {name: filter_entries(df) for name, df in self.histories().items()}
        return replace(
            self, organizations=filter_organizations(self.organizations), **histories
        )
