"""A content, audience and revenue warehouse for publishers, built as Spark jobs."""

from martwright.session import build_session
from martwright.settings import Settings

__all__ = ["Settings", "build_session"]
