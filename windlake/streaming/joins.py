"""Streaming joins of the hourly gold flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windlake.operators.gold import join_maintenance, join_power, join_weather


def stream_static_join(turbine: DataFrame, weather: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Join a stream of hourly turbine rows with a static weather table.

    Only turbine rows trigger output. The static side is read when the query
    plans each batch, so a turbine row whose weather is absent then is not
    emitted later; finish the weather table before starting this stream.
    Turbine columns named in ``carry`` are kept.
    """
    return join_weather(turbine, weather, carry)


def stream_stream_join(sensor: DataFrame, maintenance: DataFrame, power: DataFrame) -> DataFrame:
    """Chained inner stream-stream joins: maintenance on date and device, then
    power on date, window and device.

    Either side may arrive first. Without watermarks the join state is never
    evicted, so every matching combination is emitted exactly once however
    the input is batched.
    """
    return join_power(join_maintenance(sensor, maintenance), power)
