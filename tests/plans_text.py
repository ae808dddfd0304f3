"""Read a DataFrame's plans as text, the way a user sees them with ``explain``."""

import contextlib
import io


def plan_text(df, mode: str = "extended") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
