"""Multi-step builds (clean layer, versioned analytics layer, refresh, layout)
and the runnable jobs that read raw tables from a folder."""
