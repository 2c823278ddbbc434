"""Plan-level building blocks and the runnable jobs that compose the operators."""
