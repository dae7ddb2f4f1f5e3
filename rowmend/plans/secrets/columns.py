"""Encode and encrypt columns of the wide employee table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmend.functions.text import from_base64, to_base64, utf8_bytes, decode_utf8
from rowmend.plans.conventions import LATEST_SALARY_RULE, filter_salary_updates
from rowmend.plans.protected_table import ProtectedTable
from rowmend.plans.workspace import Workspace

STAFF_KEY_ID = "hr-columns"
SENSITIVE_COLUMNS = ("national_id", "bank_account", "notes")


def patch_encrypted_salaries(
    master: ProtectedTable, feed: DataFrame, staging: str
) -> DataFrame:
    """Patch the encrypted salary column of a wide table without writing any plaintext salaries.

    Returns each record's salary, decrypted from the updated table, and a ``reencrypted`` flag.
    """
    old_payloads = master.table.read().select(
        "record_id", F.col("salary").alias("old_payload")
    )
    master.update(filter_salary_updates(feed), LATEST_SALARY_RULE, staging)
    return (
        master.read(payload="salary")
        .join(old_payloads, "record_id")
        .selectExpr(
            "record_id",
            "emp_id",
            "salary",
            "payload IS DISTINCT FROM old_payload AS reencrypted",
        )
    )


def protect_employee_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table with its sensitive columns encrypted, then read them back decrypted."""
    workspace = Workspace(spark, data_dir)
    master = ProtectedTable(
        workspace.table("employee_master"), workspace.read("crypto_keys")
    )
    master.create(workspace.read("employee_master"), SENSITIVE_COLUMNS, STAFF_KEY_ID)
    key_version = F.lit(master.key_version()).cast("bigint").alias("key_version")
    decrypted_df = master.read(national_id_protected="national_id")
    return decrypted_df.select(
        "record_id", key_version, "national_id_protected", *SENSITIVE_COLUMNS
    )


def base64_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's notes as single-line base64, for channels that corrupt text, and decode them again."""
    notes = utf8_bytes(F.col("notes"))
    return (
        Workspace(spark, data_dir)
        .read("employee_master")
        .select(
            "record_id",
            F.octet_length(notes).alias("byte_count"),
            to_base64(notes).alias("encoded"),
        )
        .withColumn("decoded", decode_utf8(from_base64(F.col("encoded"))))
    )
