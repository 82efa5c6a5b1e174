"""Structured Streaming jobs that keep warehouse tables current from arriving feeds."""


def _work(spark, name: str) -> str:
    import uuid

    from vitrina.session import shared_dir
    return f"{shared_dir(spark)}/vitrina-{name}-{uuid.uuid4().hex}"


def stream_fact_comportamiento_web_job(spark, folder):
    """Consume the web-event feed into the web fact (fresh run folder) and return it."""
    from vitrina.streaming.web_fact import web_fact_from_stream
    return web_fact_from_stream(spark, folder, _work(spark, "stream-web-fact"))


def stream_ventas_dia_job(spark, folder):
    """Consume the order-line feed into the daily sales table and return it."""
    from vitrina.streaming.sales_day import sales_day_from_stream
    return sales_day_from_stream(spark, folder, _work(spark, "stream-sales-day"))


def stream_funnel_sesiones_job(spark, folder):
    """Consume the web-event feed into the session funnel table and return it."""
    from vitrina.streaming.session_funnel import session_funnel_from_stream
    return session_funnel_from_stream(spark, folder, _work(spark, "stream-funnel"))
