"""Grain and column descriptions for each mart, shown to analysts in the catalog and documentation."""

from martwright.sources.database import TableDescription

_EMAIL = {
    "email": "Trimmed and in lower case; the only link between sources. A pseudonym in the shared copy."
}
_VIDEO_ID = {"video_id": "The video platform's identifier of the video."}
_POST_ID = {"post_id": "The blog's number for the post."}
_VIDEO_LABELS = {
    "content_type": "exercise if the video is in the parent playlist, else other; null for an unknown video.",
    "exercise_category": "The first of the video's other playlists by title. Any video can have one.",
}
_QUARTER = {
    "quarter_number": "Three-month periods since a video's publication, from 1 to 20."
}
_SCALES = {
    "e": "extraversion against introversion",
    "s": "sensing against intuition",
    "t": "thinking against feeling",
    "j": "judging against perceiving",
}


def _describe_clarity_scores(prefix: str, submission: str) -> dict[str, str]:
    return {
        f"{prefix}clarity_{letter}": f"How clearly {submission} decides {scale}, as a score from 0 to 100."
        for letter, scale in _SCALES.items()
    }


def _describe_audience_metrics(period: str) -> dict[str, str]:
    return {
        "views": f"Number of views {period}; a missing figure counts as 0.",
        "watch_hours": f"Hours watched {period}, by the platform's estimate.",
        "estimated_revenue": f"Advertising income {period} in US dollars, by the platform's estimate.",
        "subscribers_gained": f"Number of viewers who subscribed {period}.",
    }


def _describe_engagement_metrics(period: str) -> dict[str, str]:
    return {
        "likes": f"Number of likes {period}; negative if more were withdrawn than given.",
        "comments": f"Number of comments written {period}.",
        "shares": f"Number of times that viewers used the share button {period}.",
    }


_VIDEO_DAY = {
    "date": "The day for which the platform reports the figures.",
    **_VIDEO_ID,
    **_VIDEO_LABELS,
    **_describe_audience_metrics("for the video on the day"),
    **_describe_engagement_metrics("for the video on the day"),
}

GLOSSARY = {
    "dim_videos": TableDescription(
        "One row per video.",
        {
            **_VIDEO_ID,
            **_VIDEO_LABELS,
            "title": "The video's title in the load that gave the publish date.",
            "publish_date": "The UTC day of publication: the earliest that any load gave, and null if one gave none.",
            "duration_iso": "The running time as an ISO 8601 duration, such as PT12M34S.",
            "tags": "The video's keywords joined by commas, unescaped; empty without any.",
            "content_type": "exercise if the video is in the parent playlist and not exempted, else other.",
        },
    ),
    "dim_blog_posts": TableDescription(
        "One row per published blog post.",
        {
            **_POST_ID,
            "slug": "Ties page views to the post. Neither unique nor decoded.",
            "title": "The headline as the blog renders it, character references included.",
            "published_at": "The instant at which the post was published.",
            "modified_at": "The instant of the post's last edit.",
            "url": "The post's public address.",
        },
    ),
    "dim_campaigns": TableDescription(
        "One row per sent email campaign.",
        {
            "campaign_id": "The mailing provider's identifier of the campaign.",
            "title": "The campaign's working name, which recipients do not see.",
            "subject_line": "The subject that recipients saw.",
            "sent_at": "The instant of sending; null if the provider gave no valid one.",
            "emails_sent": "Number of messages sent, by the provider's count.",
            "open_rate": "Share of recipients who opened it, by the provider's figure; null if exactly 0 or 1.",
            "click_rate": "Share of recipients who clicked, by the provider's figure; null if exactly 0 or 1.",
        },
    ),
    "dim_customers": TableDescription(
        "One row per address on the mailing list. Buyers and takers who never joined it are missing.",
        {
            **_EMAIL,
            "first_name": "The given name on the latest submission.",
            "personality_type": "The four-letter type as the mailing list has it.",
            "results_url": "The link to the assessment results as the mailing list has it.",
            "member_status": "The standing on the mailing list, such as subscribed, unsubscribed or cleaned.",
            "signup_source": "The way by which the address came onto the mailing list.",
            "subscribed_at": "The instant of signing up for the mailing list.",
            "opted_in_at": "The instant of confirming the sign-up.",
            "avg_open_rate": "Share of campaigns that the member opened, by the provider's figure.",
            "avg_click_rate": "Share of campaigns in which the member clicked, by the provider's figure.",
            "first_submission_date": "The instant of the earliest assessment submission; null without any.",
            "submission_count": "Number of assessment submissions; null without any.",
            **_describe_clarity_scores("latest_", "the latest submission"),
            "total_wc_spend": "Line totals of paid shop orders, currencies unconverted. Overlaps with the card spend.",
            "first_purchase_date": "The instant at which the earliest paid shop order was placed.",
            "purchase_count": "Distinct paid shop orders; null without any.",
            "total_stripe_spend": "Card charges in major units before partial refunds, currencies unconverted.",
        },
    ),
    "fct_revenue": TableDescription(
        "One row per product sold, per payment without a known product, and per day of advertising income.",
        {
            "transaction_id": "A charge, an order or a date. Repeats for a payment with several products.",
            **_EMAIL,
            "amount": "The whole payment in major units, repeated for each product. Count it once per transaction.",
            "currency": "The amount's currency: a code for card charges and advertising, the shop's symbol otherwise.",
            "created_at": "The instant of the charge or order; midnight UTC for a day of advertising income.",
            "payment_method_type": "How the buyer paid; null for advertising income.",
            "product_name": "The name on the order's line; null if no shop order is known.",
            "platform": "Where the sale was made; unknown for a charge that names neither an order nor a course.",
        },
    ),
    "fct_assessment_takers": TableDescription(
        "One row per assessment submission, staff included.",
        {
            "submission_id": "The form provider's identifier of the submission.",
            **_EMAIL,
            "submitted_at": "The instant at which the form was sent.",
            "personality_type": "The four-letter result exactly as the form gave it.",
            "results_url": "The link to the taker's results, which carries the clarity scores.",
            "checkout_url": "The link at which the taker can buy the report.",
            **_describe_clarity_scores("", "the submission"),
            "submission_source": "The form through which it came.",
            "is_test": "The address belongs to staff.",
            "is_repeat_taker": "The address has several submissions; false without an address.",
            "is_first_submission": "No submission of the address is earlier. Those without one form one group.",
            "is_latest_submission": "No submission of the address is later. Those without one form one group.",
            "first_purchase_at": "The address's first purchase of any report. It can precede the submission.",
            "hours_to_first_purchase": "Whole hours from the submission to it; negative if the purchase came first.",
            "conversion_window": "immediate (under 13 hours), within_7_days (under 192), after_7_days, not_converted.",
            "dominant_function": "The type's leading cognitive function, such as Ni; null for an unknown type.",
            "auxiliary_function": "The type's supporting cognitive function, such as Fe.",
            "dominant_name": "The archetype that stands for the leading function.",
            "auxiliary_name": "The archetype that stands for the supporting function.",
            "type_pair": "The leading and the supporting archetype, joined by a hyphen.",
            "temperament": "The type's family: SP, SJ, NF or NT.",
            "judging_function": "Whichever of the two functions is one of thinking or feeling.",
            "perceiving_function": "Whichever of the two functions is one of sensing or intuition.",
            "judging_name": "The archetype that stands for the judging function.",
            "perceiving_name": "The archetype that stands for the perceiving function.",
        },
    ),
    "fct_assessment_conversion": TableDescription(
        "One row per cluster of one person's submissions less than 25 hours apart, without staff.",
        {
            "submission_id": "The cluster's first submission.",
            **_EMAIL,
            "personality_type": "The result of the cluster's last submission.",
            "submitted_at": "The instant of the cluster's first submission.",
            "last_submitted_at": "The instant of the cluster's last submission, from which conversion is measured.",
            "first_purchase_after_submission": "The first later purchase of that type's report, also if superseded.",
            "superseded": "The person has a later cluster, so this one cannot convert.",
            "conversion_type": "immediate (under 25 hours), delayed, superseded or non_converter.",
            "converted": "The conversion is immediate or delayed.",
            "days_to_conversion": "UTC calendar days from the last submission to the purchase; null unless converted.",
        },
    ),
    "fct_video_daily": TableDescription(
        "One row per video and day with metrics, from the latest load.",
        {**_VIDEO_DAY, "title": "The video's title; null for an unknown video."},
    ),
    "fct_video_calendar": TableDescription(
        "One row per video and day with metrics, without the title.", _VIDEO_DAY
    ),
    "fct_channel_daily": TableDescription(
        "One row per day of the whole channel, from the latest report.",
        {
            "date": _VIDEO_DAY["date"],
            **_describe_audience_metrics("across the channel on the day"),
            **_describe_engagement_metrics("across the channel on the day"),
            "subscribers_lost": "Number of viewers who unsubscribed on the day.",
            "subscribers_net": "Subscribers gained minus lost; 0 if the report lacked either.",
        },
    ),
    "fct_monthly_watch_hours": TableDescription(
        "One row per month and content type, without unknown videos.",
        {
            "year_month": "The calendar month, written as yyyy-MM.",
            "year_month_sort": "The year times 100 plus the month.",
            "content_type": "exercise for the videos of the parent playlist, else other.",
            "watch_hours": "Hours for which the videos of the type were watched in the month.",
        },
    ),
    "fct_video_quarters": TableDescription(
        "One row per video and quarter of its first five years that has metrics.",
        {
            **_VIDEO_ID,
            **_QUARTER,
            **_describe_audience_metrics("for the video in the quarter"),
            "quarter_start_date": "The first day with metrics, not the quarter's bound.",
            "quarter_end_date": "The last day with metrics, not the quarter's bound.",
            "is_complete_quarter": "The quarter had ended by the run day.",
        },
    ),
    "fct_decay_curve": TableDescription(
        "One row per quarter of life that at least ten core exercises have finished.",
        {
            **_QUARTER,
            "n_videos": "Number of core exercises that have finished the quarter and have metrics in it.",
            **{
                f"p{rank}_cumulative_wh": f"The exact {name} of their watch hours up to and including the quarter."
                for rank, name in (
                    (25, "lower quartile"),
                    (50, "median"),
                    (75, "upper quartile"),
                )
            },
        },
    ),
    "fct_content_calendar": TableDescription(
        "One row per published video, post and podcast episode.",
        {
            "content_id": "The platform's identifier; unique only within a content type and podcast.",
            "title": "The title under which the item was published.",
            "published_at": "The day of publication; null for a post or episode without one.",
            "content_type": "youtube_video, blog_post or podcast_episode.",
            "platform": "The service on which the item appeared.",
            "podcast": "The tag of an episode's show; null for videos and posts.",
        },
    ),
    "fct_blog_performance": TableDescription(
        "One row per day, post and traffic source with a view.",
        {
            "date": "The day of the views in the site's own time zone.",
            **_POST_ID,
            "slug": "The post's slug, which was found in the addresses of the viewed pages.",
            "source_medium": "Where the visitors came from, as in newsletter / email; null if either part is unknown.",
            "sessions": "Page views, not visits. A view counts for every post whose slug follows a slash in its URL.",
        },
    ),
}
