"""Machine learning models trained on the source tables."""

from subledger.plans.learning.churn_risk import churn_risk_scores
from subledger.plans.learning.feedback import churn_reason_from_feedback
from subledger.plans.learning.forecast import revenue_forecast
from subledger.plans.learning.segments import account_usage_segments
from subledger.plans.learning.themes import churn_feedback_themes
from subledger.plans.learning.trial_scores import trial_conversion_scores

__all__ = [
    "account_usage_segments",
    "churn_feedback_themes",
    "churn_reason_from_feedback",
    "churn_risk_scores",
    "revenue_forecast",
    "trial_conversion_scores",
]
