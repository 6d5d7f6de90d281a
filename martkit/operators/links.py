"""Join paths between customers, the entities that own addresses, and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_owners(customers: DataFrame) -> DataFrame:
    """(customer_id, owner_id) for the customer's person and store.

    A customer reaches addresses through either id; unpivoting the two
    columns turns the OR condition into one equi-join key.
    """
    return (
        customers.select(
            "customer_id",
            F.explode(F.array_distinct(F.array_compact(F.array("person_id", "store_id")))).alias("owner_id"),
        )
    )


def customer_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer and address owned by its person or store."""
    return customer_owners(customers).join(
        addresses.withColumnRenamed("business_entity_id", "owner_id"), "owner_id"
    )


def person_names(persons: DataFrame, id_name: str, name_col: str = "name") -> DataFrame:
    """(id_name, name_col) with first_name + ' ' + last_name as stored."""
    return persons.select(
        F.col("business_entity_id").alias(id_name),
        F.concat("first_name", F.lit(" "), "last_name").alias(name_col),
    )


def customers_with_person(customers: DataFrame, persons: DataFrame, name_col: str = "customer_name") -> DataFrame:
    """Customers whose person_id has a persons row, with that person's full name."""
    return customers.select("customer_id", "person_id").join(
        person_names(persons, "person_id", name_col), "person_id"
    ).drop("person_id")
