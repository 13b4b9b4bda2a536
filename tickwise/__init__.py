"""tickwise: Spark-native analytics for stock-tick streams.

The package decodes landed tick messages, keeps a watchlist, computes per-symbol
statistics over tumbling and sliding windows, builds training examples from minute
bars, fits and applies a sigmoid-kernel up/down classifier, scores its predictions
and shapes chart-ready series. Every operator is a DataFrame -> DataFrame function
that runs the same way on batch tables and on Structured Streaming inputs.

Layout:
  sources/    declared-schema readers of the landed tables and message sinks
  functions/  column expressions (JSON decoding, moments, kernels, encoders)
  operators/  the relational operators (decode, stats, watchlist, series, ...)
  plans/      runnable jobs over a folder of tables, one per data product
  streaming/  streaming versions of the jobs, with checkpoints and watermarks
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
