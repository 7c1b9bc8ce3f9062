"""Model names as typed by users, their canonical form and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naive forecasters, then learned ones: the fixed display order of models.
BASELINES = ["last_value", "moving_average", "weekly_seasonal_naive"]
LEARNED = ["lstm", "transformer", "patch_channel_mixer"]
MODEL_ORDER = BASELINES + LEARNED

# Other names that select the patch/channel mixer.
MIXER_ALIASES = ["trend_conv_transformer", "proposed", "improved", "patchchannelmixer"]

# Display labels of the known models.
LABELS = {
    "last_value": "Last Value",
    "moving_average": "Moving Average",
    "weekly_seasonal_naive": "Weekly Seasonal",
    "lstm": "LSTM",
    "transformer": "Transformer",
    "patch_channel_mixer": "PatchChannelMixer",
}


def canonical_model(name: Column) -> Column:
    """Lower-case the name, turn '-' into '_', and map mixer aliases. No trimming."""
    folded = F.translate(F.lower(name), "-", "_")
    return F.when(folded.isin(MIXER_ALIASES), F.lit("patch_channel_mixer")).otherwise(folded)


def is_baseline(canonical: Column) -> Column:
    return F.coalesce(canonical.isin(BASELINES), F.lit(False))


def is_known_model(canonical: Column) -> Column:
    return F.coalesce(canonical.isin(MODEL_ORDER), F.lit(False))


def model_label(name: Column) -> Column:
    """Display label of a canonical name, falling back to the name itself."""
    labels = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(labels, name), name)


def model_rank(canonical: Column) -> Column:
    """1-based position in the display order; unknown models get 0 and sort last by name."""
    return F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), canonical)
