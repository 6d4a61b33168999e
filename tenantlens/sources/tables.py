"""Access to the landed feeds stored as one Parquet table per feed under a root.

Each feed table keeps the raw fields as the service sent them plus
``source_file``, the landing path whose last three folders carry the
snapshot date. Reading is lazy: Catalyst prunes the columns and pushes the
filters of whatever job reads the table down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = (
    "activity_events",
    "catalog_scans",
    "directory_users",
    "subscribed_skus",
    "directory_groups",
    "group_members",
    "dataset_refreshes",
    "capacities",
    "gateways",
    "gateway_datasources",
    "gateway_checks",
    "gateway_users",
    "workspace_users",
    "setting_documents",
    "capacity_metrics",
)

#: Fields of the event, directory and gateway feeds, for days on which one of them did not land or did not send them all.
FEED_SCHEMAS = {
    "activity_events": "Id string, RecordType bigint, CreationTime string, Operation string, OrganizationId string, UserType bigint, UserKey string, "
                       "Workload string, UserId string, ClientIP string, Activity string, ItemName string, WorkSpaceName string, DatasetName string, "
                       "CapacityId string, CapacityName string, WorkspaceId string, ObjectId string, DatasetId string, DataConnectivityMode string, "
                       "ArtifactId string, ArtifactName string, IsSuccess boolean, RequestId string, ActivityId string, RefreshType string, "
                       "LastRefreshTime string, ArtifactKind string, RefreshEnforcementPolicy bigint, ItemId string, BillingType bigint, "
                       "Datasets array<struct<DatasetId:string,DatasetName:string>>, ModelsSnapshots array<bigint>, "
                       "ExportedArtifactInfo struct<ArtifactId:bigint,ArtifactType:string,ExportType:string>, "
                       "Schedules struct<Days:array<string>,RefreshFrequency:string,Time:array<string>,TimeZone:string>, "
                       "SubscriptionSchedule struct<Type:string,Time:array<string>,WeekDays:array<string>>",
    "directory_users": "id string, displayName string, userPrincipalName string, mail string, accountEnabled boolean, userType string, "
                       "assignedLicenses array<struct<skuId:string,disabledPlans:array<string>>>",
    "subscribed_skus": "id string, skuId string, skuPartNumber string, capabilityStatus string, consumedUnits bigint, "
                       "prepaidUnits struct<enabled:bigint,suspended:bigint,warning:bigint>",
    "directory_groups": "id string, displayName string, mail string, mailEnabled boolean, securityEnabled boolean, groupTypes array<string>, "
                        "isPowerBIAudienceGroup boolean",
    "group_members": "groupId string, groupDisplayName string, isPowerBIAudienceGroup boolean, memberId string, memberType string, "
                     "displayName string, userPrincipalName string, mail string, accountEnabled boolean, userType string",
    "capacities": "id string, displayName string, sku string, state string, region string, capacityUserAccessRight string, "
                  "admins array<string>, users array<string>",
    "gateways": "id string, name string, type string, status string",
    "gateway_datasources": "id string, gatewayId string, name string, datasourceName string, datasourceType string, credentialType string, "
                           "connectionDetails string",
    "gateway_checks": "datasourceId string, gatewayId string, statusCode bigint, error struct<code:string,`pbi.error`:struct<code:string,"
                      "parameters:map<string,string>,details:array<struct<message:string,detail:string>>,exceptionCulprit:bigint>>",
    "gateway_users": "id string, gatewayId string, datasourceId string, displayName string, emailAddress string, principalType string, "
                     "gatewayUserAccessRight string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def narrow_type(dtype: T.DataType, paths: Iterable[str]) -> T.DataType:
    """The type with only the fields that dotted ``paths`` name, through structs and arrays of structs.

    An empty path keeps everything below it. Names that the type lacks raise ``KeyError``.
    """
    paths = list(paths)
    if "" in paths:
        return dtype
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(narrow_type(dtype.elementType, paths), dtype.containsNull)
    wanted: dict[str, list[str]] = {}
    for path in paths:
        name, _, rest = path.partition(".")
        wanted.setdefault(name, []).append(rest)
    if missing := wanted.keys() - set(dtype.fieldNames()):
        raise KeyError(f"no such fields: {sorted(missing)}")
    return T.StructType([T.StructField(f.name, narrow_type(f.dataType, wanted[f.name]), f.nullable)
                         for f in dtype.fields if f.name in wanted])


def read_table(spark: SparkSession, root: str, name: str, fields: Iterable[str] | None = None) -> DataFrame:
    """The named feed table under ``root``.

    With ``fields`` (dotted paths such as ``workspaces.datasets.id``) the files are read
    with a schema of these alone, so no other part of a nested column is read, also
    where the optimizer could not tell after several generators.
    """
    table = spark.read.parquet(table_path(root, name))
    if fields is None:
        return table
    return spark.read.schema(narrow_type(table.schema, fields)).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The named directory or gateway feed with its declared fields; an empty table if it has not landed."""
    schema = f"{FEED_SCHEMAS[name]}, source_file string"
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_feed_files(spark: SparkSession, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """A feed read file by file: (rows with the ``file`` they came from, all landed files as ``feed`` and ``file``).

    A file that cannot be read, or whose fields do not fit the declared ones, gives no
    rows and stops nothing: it is then among the files, but not in the rows.
    """
    schema = f"{FEED_SCHEMAS[name]}, source_file string"
    path = table_path(root, name)
    try:
        rows = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(path)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, file string"), spark.createDataFrame([], "feed string, file string")
    return (rows.withColumn("file", F.col("_metadata.file_path")),
            files.select(F.lit(name).alias("feed"), F.col("_metadata.file_path").alias("file")))
