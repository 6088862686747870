"""Plans built from operators: spend, report views, summaries, history builds and increments."""
