"""Daily product recommendations from ad and product-view logs, on Apache Spark."""

from adrank.models import MODELS, TOP_CTR, TOP_VIEWS, Model
from adrank.session import build_session

__all__ = ["MODELS", "TOP_CTR", "TOP_VIEWS", "Model", "build_session"]
