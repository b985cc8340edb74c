"""Business names for pipelines, stages, lead sources and offices.

Reports reference them only through these constants, so renaming a pipeline takes one change here.
"""

# Pipelines: L2C for sales, CLT for service delivery.
EDUCATION = "L2C-Education"
VISA = "L2C-Visa"
SKILLS = "L2C-Skills"
ADMISSION = "CLT-Admission"
VISA_SERVICE = "CLT-Visa"
ACCOUNTS = "Accounts"
FUNNEL_PREFIXES = ("L2C", "CLT")
LEGACY_PREFIX = "Legacy"

# Both a pipeline name and a form name prefix. Handling enquiries does not count as sales.
QUERY_HANDLING = "Query Management"

# Stages. COE stands for Confirmation of Enrolment.
NEW_LEAD = "New Lead"
QUALIFIER = "Qualifier"
IN_COMMUNICATION = "In Communication"
PRE_SALES = "Pre Sales"
PRE_SALES_1 = "Pre Sales (1)"
PRE_SALES_2 = "Pre Sales (2)"
NON_RESPONDERS = "Non Responders"
FOLLOW_UP_1 = "Follow up 1"
FOLLOW_UP_2 = "Follow up 2"
LINK_SHARED = "Booking Link Shared"
APPOINTMENT_BOOKED = "Appointment Booked"
VISA_BOOKED = "Visa Appointment Booked"
NO_SHOW = "No Show"
POST_CONSULTATION = "Post Consultation"
FEE_REQUESTED = "Fee Requested"
FEE_PAID = "Fee Paid"
INITIAL_REQUESTED = "Initial Requested"
INITIAL_RECEIVED = "Initial Received"
PAYMENT_RECEIVED = "Payment Received"
COE_PAYMENT_RECEIVED = "COE Payment Received"
COE_REQUESTED = "Requested for COE"
COE_RECEIVED = "COE Received"
APPLICATION_SUBMITTED = "Application Submitted"
ACKNOWLEDGMENT_SENT = "Acknowledgment Sent"
COLD_LEADS = "Cold Leads"
JUNK_LEADS = "Junk Leads"

# Stage positions in the education pipeline. The last holds cold leads and is not funnel progress.
QUALIFIED_ORDER = 1
LINK_SHARED_ORDER = 4
BOOKED_ORDER = 5
PARKING_ORDER = 12

# Stage positions in the visa sales pipeline.
VISA_BOOKED_ORDER = 1
VISA_SHOWED_ORDER = 2

# Lead sources. Contacts attributed to the last two are not counted as leads.
PAID_SOCIAL = "Paid Social"
ORGANIC_SEARCH = "Organic Search"
SOCIAL_MEDIA = "Social media"
REFERRAL = "Referral"
DIRECT = "Direct"
DIRECT_TRAFFIC = "Direct traffic"
WALK_IN = "Walk-in"
RETURNING_CLIENT = "Returning Client"
UNKNOWN = "Unknown"
OTHER_OR_UNKNOWN = "Other / Unknown"
QUERIES = "Queries"
NO_ACTIVITY = "No Activity"

# Traffic sources that the CRM itself assigns to form submissions.
TRAFFIC_SOURCES = (
    PAID_SOCIAL,
    ORGANIC_SEARCH,
    SOCIAL_MEDIA,
    REFERRAL,
    DIRECT,
    DIRECT_TRAFFIC,
)

# Contact names of the social-media auto-responder, lower-cased.
AUTO_RESPONDERS = ("insta user", "insta ai")

# Activity not attributed to a consultant's office defaults to the head office.
HEAD_OFFICE = "Sydney"
UNASSIGNED = "Unassigned"
SLOTS_PER_DAY = 13

# Placeholders in report labels.
NONE = "(none)"
NO_CAMPAIGN = "(no campaign)"
ALL_PLACEHOLDER = "(all)"
ALL = "All"
TOTAL = "Total"
OTHERS = "Others"
