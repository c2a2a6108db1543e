"""Table definitions for the trusted and curated zones."""

from stridelake.storage.lake import Table

CUSTOMER_TRUSTED = Table("customer_trusted", "customer/trusted")
ACCELEROMETER_TRUSTED = Table("accelerometer_trusted", "accelerometer/trusted")
CUSTOMER_CURATED = Table("customer_curated", "customer/curated")
STEP_TRAINER_TRUSTED = Table("step_trainer_trusted", "step_trainer/trusted")
MACHINE_LEARNING_CURATED = Table("machine_learning_curated", "step_trainer/curated")

ZONE_TABLES = (
    CUSTOMER_TRUSTED,
    ACCELEROMETER_TRUSTED,
    CUSTOMER_CURATED,
    STEP_TRAINER_TRUSTED,
    MACHINE_LEARNING_CURATED,
)

# Stricter companion tables for consumers that cannot tolerate duplicated readings or cross-customer pairs.
CONSENT_HISTORY = Table("consent_history", "customer/consent_history")
ACCELEROMETER_AFTER_CONSENT = Table(
    "accelerometer_after_consent", "accelerometer/trusted_after_consent"
)
STEP_TRAINER_TRUSTED_ONCE = Table(
    "step_trainer_trusted_once", "step_trainer/trusted_once"
)
MACHINE_LEARNING_SAME_OWNER = Table(
    "machine_learning_same_owner", "step_trainer/curated_same_owner"
)
MACHINE_LEARNING_NEAREST_TIME = Table(
    "machine_learning_nearest_time", "step_trainer/curated_nearest_time"
)
MACHINE_LEARNING_CLOCK_CORRECTED = Table(
    "machine_learning_clock_corrected", "step_trainer/curated_clock_corrected"
)

STRIDE_FEATURES = Table("stride_motion_features", "step_trainer/curated_strides")
