"""Calendar features and trailing-window features over provider and patient claim histories."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.features.feature_set import FeatureSet
from claimsift.functions.arithmetic import flag, quoted, safe_divide
from claimsift.operators.look_back import (
    Timelines,
    TrailingWindowSpec,
    with_trailing_measures,
)
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.slices import Census
from claimsift.operators.waves import SINGLE_WAVE, Wave
from claimsift.schema import DATE_COLUMNS, ID, ENTITY_COLUMNS, has_columns
from claimsift.sources.scratch import (
    materialize_and_release,
    materialize_sequentially,
    release_shuffles,
    scratch_path,
)

PROVIDER_WINDOWS = (7, 14, 30, 60, 90)
PATIENT_WINDOWS = (7, 30)

PATIENT_MEASURES = TrailingWindowSpec(
    "patient_id",
    gap="patient_days_since_last_claim",
    counts={f"patient_claims_{days}d": days for days in PATIENT_WINDOWS},
)

# Month and day of the US public holidays, with the floating ones fixed to a typical date.
HOLIDAYS = (
    (1, 1),
    (1, 20),
    (2, 17),
    (5, 27),
    (7, 4),
    (9, 1),
    (10, 14),
    (11, 11),
    (11, 28),
    (12, 25),
)
HOLIDAY_WINDOW_DAYS = 2

# Sentinel that replaces a zero-day gap when computing claim velocity.
MISSING_GAP_DAYS = 999


def get_primary_date_column(claims: DataFrame) -> str | None:
    """Return the first of ``DATE_COLUMNS`` present in the claims, or None if there is none."""
    return next((name for name in DATE_COLUMNS if name in claims.columns), None)


def with_timelines(
    claims: DataFrame,
    windows: Sequence[int] = PROVIDER_WINDOWS,
    census: Census | None = None,
    lookups: Sequence[Lookup] = (),
    wanted: str = "true",
    staged: bool = False,
) -> DataFrame:
    """Add provider and patient trailing-window features where the columns exist, and join the ``lookups``.

    Lookups keyed by patient or provider reuse that timeline's shuffle; the rest are joined first. With lookups
    and unique IDs, full rows are shuffled only once, by provider, and earlier steps shuffle only key columns.
    If ``staged``, those steps are materialized and their shuffle files are released before the final shuffle.

    Only claims matching the ``wanted`` predicate are returned. The rest still contribute to the window aggregates.
    """
    census = census or Census.of(claims).stored()
    (result,) = iter_timeline_batches(
        claims, windows, census, lookups, wanted, [SINGLE_WAVE], staged
    )
    return result


def iter_timeline_batches(
    claims: DataFrame,
    windows: Sequence[int],
    census: Census,
    lookups: Sequence[Lookup],
    wanted: str,
    waves: Sequence[Wave],
    staged: bool = True,
) -> Iterator[DataFrame]:
    """Return the output of :func:`with_timelines` as one batch per wave. Multiple waves imply ``staged``.

    Each batch shuffles only its own claims, so writing batches sequentially limits shuffle disk usage to one wave.
    """
    spark = claims.sparkSession
    date_col = get_primary_date_column(claims)
    is_batched = len(waves) > 1
    lookups_by_entity = {"patient_id": [], "provider_id": [], None: []}
    for lookup in lookups:
        lookups_by_entity[
            next(
                (
                    entity
                    for entity in lookups_by_entity
                    if date_col and entity in lookup.keys
                ),
                None,
            )
        ].append(lookup)
    target_claims = claims.filter(wanted)
    context_claims = claims.filter(f"({wanted}) IS NOT TRUE")

    def iter_window_batches(
        df: DataFrame,
        spec: TrailingWindowSpec,
        initial_lookups: Sequence[Lookup] = (),
        extra_features: DataFrame | None = None,
    ) -> Iterator[DataFrame]:
        timelines = Timelines.cut(
            census, spec, date_col, lookups_by_entity[spec.entity]
        )
        if is_batched:
            release_shuffles(spark)
            timelines = timelines.stored()
        amount_cols = ["claim_amount"] if spec.means else []
        context_rows = context_claims.select(
            ID, spec.entity, date_col, *amount_cols, F.lit(True).alias("_backdrop")
        )
        for wave in waves:
            batch = (
                attach(timelines.within(wave, df), *initial_lookups, census=census)
                if initial_lookups
                else df
            )
            batch = timelines.measure(
                batch.unionByName(context_rows, allowMissingColumns=True),
                extra_features,
                wave,
            )
            yield batch.filter("_backdrop IS NULL").drop("_backdrop")

    def iter_patient_batches(df: DataFrame) -> Iterator[DataFrame]:
        if date_col and "patient_id" in df.columns:
            return iter_window_batches(df, PATIENT_MEASURES, lookups_by_entity[None])
        return (
            attach(df.filter(wave.holds(ID)), *lookups_by_entity[None], census=census)
            for wave in waves
        )

    def with_patient_features(
        df: DataFrame, should_materialize: bool, drop_cols: Sequence[str] = ()
    ) -> DataFrame:
        batches = (batch.drop(*drop_cols) for batch in iter_patient_batches(df))
        return (
            materialize_sequentially(spark, batches, scratch_path(spark, "by_patient"))
            if should_materialize
            else next(batches)
        )

    def iter_provider_batches(
        df: DataFrame, extra_features: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        batches = iter_window_batches(
            df, provider_measures(windows, windows), extra_features=extra_features
        )
        return (batch.withColumns(velocity_exprs(windows)) for batch in batches)

    if not date_col or "provider_id" not in claims.columns:
        return iter_patient_batches(target_claims)
    if lookups and has_columns(claims, *ENTITY_COLUMNS):
        timeline_keys = [ID, "provider_id", date_col]
        staged = staged or is_batched
        join_keys = sorted(
            {"patient_id", *(key for lookup in lookups for key in lookup.keys)}
            - set(timeline_keys)
        )
        key_projection = target_claims.select(*timeline_keys, *map(quoted, join_keys))
        keys_df = (
            key_projection
            if staged
            else materialize_and_release(spark, lambda: key_projection, "keys")
        )
        if _has_distinct_ids(keys_df):
            return iter_provider_batches(
                target_claims, with_patient_features(keys_df, staged, join_keys)
            )
    return iter_provider_batches(with_patient_features(target_claims, is_batched))


def _has_distinct_ids(claims: DataFrame) -> bool:
    return claims.groupBy(ID).count().filter("count > 1").isEmpty()


def calendar_features(claims: DataFrame) -> FeatureSet:
    """Build features for weekday (Monday is 0), position in the month and year, and same-month holiday proximity."""
    date_col = get_primary_date_column(claims)
    if date_col is None:
        return FeatureSet()
    day_offsets = range(-HOLIDAY_WINDOW_DAYS, HOLIDAY_WINDOW_DAYS + 1)
    near_holidays = ", ".join(
        str(month * 100 + day + offset)
        for month, day in HOLIDAYS
        for offset in day_offsets
    )
    return FeatureSet(
        formulas={
            "day_of_week": F.weekday(date_col),
            "is_weekend": flag(f"weekday({date_col}) >= 5"),
            "month": F.month(date_col),
            "quarter": F.quarter(date_col),
            "day_of_month": F.dayofmonth(date_col),
            "is_month_end": flag(f"dayofmonth({date_col}) >= 28"),
            "is_month_start": flag(f"dayofmonth({date_col}) <= 3"),
            "is_near_holiday": flag(
                f"month({date_col}) * 100 + dayofmonth({date_col}) IN ({near_holidays})"
            ),
        }
    )


def provider_measures(
    count_days: Sequence[int] = PROVIDER_WINDOWS,
    mean_claims: Sequence[int] = PROVIDER_WINDOWS,
) -> TrailingWindowSpec:
    """Build the provider trailing-window spec. The ``prov_amount_`` windows are sized in claims, not days."""
    return TrailingWindowSpec(
        "provider_id",
        gap="prov_days_since_last_claim",
        counts={f"prov_claims_{days}d": days for days in count_days},
        means={f"prov_amount_{size}d": size for size in mean_claims},
    )


def velocity_exprs(count_days: Sequence[int] = PROVIDER_WINDOWS) -> dict[str, Column]:
    """Build expressions for provider claim velocity and the ratio of claim counts in the first and last windows."""
    gap_col = "prov_days_since_last_claim"
    formulas = {
        "prov_claim_velocity": F.expr(
            f"1 / IF({gap_col} = 0, {MISSING_GAP_DAYS}, {gap_col})"
        )
    }
    if len(count_days) > 1:
        formulas["prov_velocity_ratio"] = safe_divide(
            f"prov_claims_{count_days[0]}d", f"prov_claims_{count_days[-1]}d"
        )
    return formulas


def with_provider_timeline(
    claims: DataFrame,
    date_col: str = "claim_date",
    count_days: Sequence[int] = PROVIDER_WINDOWS,
    mean_claims: Sequence[int] = PROVIDER_WINDOWS,
) -> DataFrame:
    """Add the provider's trailing claim counts and mean amounts, days since the last claim and claim velocity."""
    with_measures = with_trailing_measures(
        claims, provider_measures(count_days, mean_claims), date_col
    )
    return with_measures.withColumns(velocity_exprs(count_days))


def with_patient_timeline(claims: DataFrame, date_col: str = "claim_date") -> DataFrame:
    """Add the patient's trailing claim counts and days since the last claim."""
    return with_trailing_measures(claims, PATIENT_MEASURES, date_col)
