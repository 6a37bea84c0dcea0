"""Jobs that preprocess flow tables for modelling."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import columns, aliased_columns
from wiresift.functions.labels import feature_names, with_derived_features
from wiresift.models.pca import VARIANCE_TO_KEEP, PrincipalComponents
from wiresift.models.preprocessor import FlowPreprocessor, deduplicate_records
from wiresift.models.scaling import Standardizer
from wiresift.operators.sampling import SEED, in_sample, sample_by_key
from wiresift.schemas import FLOW_IDENTITY, LABELLED_FLOW
from wiresift.session import run_concurrently, over_wide_rows
from wiresift.sources import labelled_csv
from wiresift.sources.files import Source
from wiresift.sources.flow_files import read_flows_by_origin, read_matrix
from wiresift.sources.labelled_flows import read_labelled_flows
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import materialize, materialize_with_metrics

IDENTITY_COLUMNS = ("record_id", *FLOW_IDENTITY)


def _combine_flows(
    spark: SparkSession, attack: Source, benign: Source | None
) -> DataFrame:
    """Union attack and benign flows. A DataFrame passed without ``benign`` is assumed to contain both."""
    if benign is not None:
        return read_flows_by_origin(spark, attack=attack, benign=benign)
    if isinstance(attack, DataFrame):
        return attack
    raise InputError("A path of benign flows is needed as well as one of attack flows.")


def downsample_flows(
    spark: SparkSession,
    attack: Source,
    benign: Source | None,
    output_dir: str,
    rate: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Sample flow records deterministically by ``record_id``, so the sample is consistent across tables.

    Writes ``sampled_flows``, ``identity`` and ``sample.json``; returns the ``kept`` flag for every record.
    """
    output = OutputFolder(spark, output_dir)
    flows = _combine_flows(spark, attack, benign).withColumns(
        columns(kept=in_sample("record_id", rate, seed))
    )
    sample_flags = flows.select("record_id", "origin", "kept").distinct()

    def write_sample() -> None:
        sampled_flows = output.table(
            "sampled_flows", flows.filter("kept").drop("kept").distinct()
        )
        output.table("identity", sampled_flows.select(*IDENTITY_COLUMNS))

    (sample_flags, row_counts), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            sample_flags, flows_before="count(*)", flows_after="count_if(kept)"
        ),
        write_sample,
    )
    output.report("sample", row_counts)
    return sample_flags


@over_wide_rows
def preprocess_flows(
    spark: SparkSession,
    attack: Source,
    benign: Source | None,
    output_dir: str,
    sample_rate: float | None = None,
    scaler: str = "minmax",
    seed: int = SEED,
) -> DataFrame:
    """Combine attack and benign flows, then clean, encode and scale them into an unlabelled feature matrix.

    Writes ``matrix``, each record's ``identity`` without imputation, and ``preprocessor.json`` for reuse on new flows.
    """
    output = OutputFolder(spark, output_dir)
    records = deduplicate_records(
        sample_by_key(
            _combine_flows(spark, attack, benign), "record_id", sample_rate, seed
        )
    )

    def write_matrix() -> DataFrame:
        preprocessor = FlowPreprocessor.fit(records, scaler)
        preprocessor.save(spark, output.path("preprocessor.json"))
        return output.table("matrix", preprocessor.transform(records))

    return run_concurrently(
        spark,
        write_matrix,
        lambda: output.table("identity", records.select(*IDENTITY_COLUMNS)),
    )[0]


def reduce_matrix(
    spark: SparkSession,
    matrix: Source,
    output_dir: str,
    variance: float = VARIANCE_TO_KEEP,
) -> DataFrame:
    """Reduce a feature matrix with PCA, keeping enough components to explain the given fraction of variance.

    Writes the projected rows to ``coordinates``; returns the explained variance per component.
    """
    matrix_df = read_matrix(spark, matrix)
    pca = PrincipalComponents.fit(matrix_df)
    projected_df = matrix_df.withColumn(
        "coordinates", pca.coordinates(pca.needed_for(variance))
    ).drop("features")
    OutputFolder(spark, output_dir).table("coordinates", projected_df)
    return pca.explained_variance(spark, variance)


def load_labelled_csvs(
    spark: SparkSession,
    files: Source,
    output_dir: str,
    sample_fraction: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Load a directory of labelled flow CSVs with inconsistent headers and mixed encodings into one typed table.

    Writes ``labelled_flows`` with any extra columns, the ``rejected`` records, and a summary of the ``files``.
    """
    output = OutputFolder(spark, output_dir)
    csv_files = labelled_csv.read_labelled_files(spark, files)
    headers, metrics = materialize_with_metrics(
        labelled_csv.read_headers(csv_files), files="count(*)"
    )
    if not metrics["files"]:
        raise InputError("There is no labelled CSV file to load.")
    column_names = list(
        dict.fromkeys([*LABELLED_FLOW, *labelled_csv.column_names(headers)])
    )
    records = materialize(labelled_csv.read_csv_records(csv_files, column_names))
    typed_records = sample_by_key(
        labelled_csv.cast_records(records, column_names),
        ", ".join(labelled_csv.RECORD_KEY),
        sample_fraction,
        seed,
    )
    counts = records.groupBy("file_path").agg(
        *aliased_columns(rows="count_if(problem IS NULL)", rejected="count(problem)")
    )
    summary = (
        headers.selectExpr("file_path", "size(names) AS columns")
        .join(counts, "file_path", "left")
        .fillna(0)
    )
    rejected_records = records.filter("problem IS NOT NULL").withColumns(
        columns(cells="to_json(cells)")
    )
    labelled_flows, *_ = run_concurrently(
        spark,
        lambda: output.table("labelled_flows", typed_records),
        lambda: output.csv("rejected", rejected_records),
        lambda: output.csv("files", summary),
    )
    return labelled_flows


def scale_labelled_flows(
    spark: SparkSession, flows: Source, output_dir: str
) -> DataFrame:
    """Select the transferable features of labelled flows, impute missing values with medians and standardize them.

    Writes ``matrix`` and ``scaler.json``; returns the fitted statistics per feature.
    """
    output = OutputFolder(spark, output_dir)
    features_df = with_derived_features(read_labelled_flows(spark, flows))
    scaler = Standardizer.fit(features_df, feature_names(features_df))
    output.table(
        "matrix", features_df.select("sample_id", *aliased_columns(**scaler.scaled()))
    )
    scaler.save(spark, output.path("scaler.json"))
    return scaler.describe(spark)
