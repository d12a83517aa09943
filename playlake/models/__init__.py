"""Models trained on listening data: preferences, churn, upgrades and demand."""
